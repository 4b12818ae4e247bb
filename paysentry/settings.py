"""Business rules and shared settings for fraud detection."""

from dataclasses import dataclass

# Topic names.
INCOMING_TOPIC = "transactions"
TRANSACTIONS_TOPIC = "all_transactions"
ALERTS_TOPIC = "fraud_alerts"

# A score must be strictly above these thresholds to predict fraud or count as high severity.
PREDICTION_THRESHOLD = 0.5
HIGH_SEVERITY = 0.9

# Placeholders for missing values in the stores and for blank locations in reports.
MISSING_LABEL = "UNKNOWN"
BLANK_LOCATION_LABEL = "Unknown"

TRIGGER_SECONDS = 5
LATENESS_SECONDS = 600


@dataclass(frozen=True)
class ScoringRules:
    """Settings for feature computation and alerting.

    Attributes:
        fraud_threshold: a payment is flagged when its score is strictly above this.
        high_risk: a sender's risk score at or above this counts as high risk.
        frame_seconds: the lookback window for a user's rolling features, in seconds.
    """

    fraud_threshold: float
    high_risk: float
    frame_seconds: int = 600


DEPLOYED = ScoringRules(fraud_threshold=0.6, high_risk=0.75)
STANDALONE = ScoringRules(fraud_threshold=0.8, high_risk=0.7)
