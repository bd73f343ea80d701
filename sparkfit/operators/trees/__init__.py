"""Decision trees and ensembles, trained level by level from aggregated statistics."""
