"""Data-parallel training and batch scoring of neural networks.

Spark handles partitioning, shuffling and aggregation; NumPy does the computation within each task.
"""
