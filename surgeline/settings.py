"""Deployment settings: the organisation, site and area codes of the health system the jobs serve.

Every job takes these as parameters; the values below are the defaults of the system this
repository is configured for. Override them per deployment rather than editing the jobs.
"""

from __future__ import annotations

# Emergency-department sites whose admitted visits form the 'ae' performance signal.
AE_SITES = ("R5001", "R50C2", "R5W01", "RU501")

# Commissioning area whose category 2 incidents form the 'ambulance' performance signal.
AMBULANCE_CCG = "80H"

# Acute trusts and their weights in the system escalation score (weights sum to 1).
TRUST_WEIGHTS = {"R50": 0.516, "RU5": 0.178, "R5W": 0.306}

# System-level body that reports the provided escalation level.
SYSTEM_ORG = "RV3"

# Metric names the jobs rely on.
ESCALATION_POINTS_METRIC = "Aggregated escalation points score"
PROVIDED_LEVEL_METRIC = "System escalation level (provided)"
OCCUPANCY_METRIC = "Patients in department (all types)"
COMMENT_METRIC = "Comment"

# Metric names matching this pattern (case-insensitive) are not used as score predictors.
PREDICTOR_EXCLUDE_PATTERN = "escalation"

# Calendar of the metric catalogue: coverage is judged from CATALOGUE_START to CATALOGUE_END and,
# for the short-series rule, after CATALOGUE_CUTOFF.
CATALOGUE_START = "2023-04-01"
CATALOGUE_END = "2024-06-30"
CATALOGUE_CUTOFF = "2024-04-01"

# Forecast horizon (days ahead) of the single-horizon model jobs.
DEFAULT_HORIZON = 1

# Forecast horizons (days ahead) of the multi-horizon model job.
HORIZONS = tuple(range(1, 11))
