"""Names of the tables and directories that batch jobs write to a workspace."""

LOG = "log"
QUARANTINE = "quarantine"
SALVAGE = "salvage"

SAMPLED_USERS = "sampled_users"
SAMPLE = "sample"

EVENTS = "events"
SESSIONS = "sessions"
USERS = "users"

PREDICTIONS = "predictions"
SCORING_MODEL = "scoring_model"
SCORES = "scores"

DEPTH_METRICS = "forest_depth/metrics"
DEPTH_CHOICE = "forest_depth/choice"
DEPTH_PREDICTIONS = "forest_depth/predictions"

# Tables updated incrementally from feeds.
LIVE_LOG = "live_log"
LIVE_SESSIONS = "live_sessions"
LIVE_USERS = "live_users"

# Directories containing several small tables or documents.
METRICS = "metrics"
MODEL_REPORTS = "model_reports"
DASHBOARD = "dashboard"
