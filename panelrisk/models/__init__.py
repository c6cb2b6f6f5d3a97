"""Boosted trees and dense networks: distributed training, scoring, attribution and grid search."""
