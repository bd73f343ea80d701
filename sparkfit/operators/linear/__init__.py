"""Linear models: least squares from one-pass moments, gradient descent and softmax regression."""
