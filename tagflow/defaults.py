"""Default settings for the monthly pipeline."""

# Illness hashtags to track, without the leading "#".
WATCH_LIST = ("covid19", "pneumonia", "gripe", "sinusite", "asma")

# Per-search language filter, result limit and number of landing files.
LANGUAGE = "pt"
RESULT_CAP = 10_000
LANDING_FILES = 5

# Retry count and delay for a failed pipeline stage.
STAGE_RETRIES = 3
RETRY_DELAY_SECONDS = 30
