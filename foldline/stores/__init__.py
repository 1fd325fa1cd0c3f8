"""State persisted between jobs: the run log, model registry, served predictions and per-dataset outputs."""
