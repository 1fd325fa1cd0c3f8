"""Distributed training: sharded model fitting, experiment tracking and library baselines."""
