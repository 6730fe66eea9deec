"""Models trained on earlier runs. Each has `train` (which also saves it), `load` and `score`."""
