"""Models trained on the catalogue. Predictors train before a cut-off date and predict after it."""

DEFAULT_CUTOFF = "2024-01-01"
