"""Scoring with a logistic regression model stored as a table of terms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysentry.functions.decisions import fraud_flag, fraud_probability
from paysentry.model.categories import CategoryLookup
from paysentry.schemas import CATEGORICAL_FEATURES, DOUBLE, TEXT, build_schema
from paysentry.settings import DEPLOYED, ScoringRules

INTERCEPT = "intercept"
TERM_SCHEMA = build_schema(feature=TEXT, category=TEXT, weight=DOUBLE)

_CONTRIBUTION_COLUMN = "_contribution"


class FraudModel:
    """A logistic model with an intercept and weights for numeric features and exact category values.

    A row's margin is the sum of weight * input, and its score is the sigmoid of the margin. Null
    and unseen categories contribute 0; a null numeric feature makes both margin and score null.
    Scoring uses column arithmetic, so it builds no vectors and runs in Spark's generated code.
    """

    def __init__(self, name: str, terms: DataFrame):
        self.name = name
        category = F.when(
            F.col("feature").isin(*CATEGORICAL_FEATURES), F.col("category")
        )
        self._category_weights = CategoryLookup(
            terms.withColumn("category", category), "weight"
        )
        self.terms = self._category_weights.table
        weights = self._category_weights.without_category()
        if not weights:
            raise ValueError(
                f"model {name!r} has neither an intercept nor a numeric input"
            )
        self.intercept = weights.pop(INTERCEPT, 0.0)
        self.number_weights = {
            f: weights[f] for f in sorted(weights) if f not in CATEGORICAL_FEATURES
        }

    @classmethod
    def from_catalogue(cls, catalogue_df: DataFrame, name: str) -> "FraudModel":
        """Load the named model from a table of terms with a `model_name` column."""
        return cls(name, catalogue_df.filter(F.col("model_name") == name))

    @property
    def contributions(self) -> dict[str, str]:
        """Mapping from each feature to its output column in `with_contributions`."""
        return {
            name: name + _CONTRIBUTION_COLUMN
            for name in [*self.number_weights, *CATEGORICAL_FEATURES]
        }

    def with_contributions(self, df: DataFrame) -> DataFrame:
        """Add `margin` and each feature's contribution to it."""
        output_cols = self.contributions
        contribution_exprs = {
            output_cols[f]: F.col(f) * weight
            for f, weight in self.number_weights.items()
        }
        contribution_exprs |= {
            output_cols[f]: F.coalesce(output_cols[f], F.lit(0.0))
            for f in CATEGORICAL_FEATURES
        }
        return (
            self._category_weights.attach(df, _CONTRIBUTION_COLUMN)
            .withColumns(contribution_exprs)
            .withColumn(
                "margin", F.expr(" + ".join(contribution_exprs)) + self.intercept
            )
        )

    def with_margin(self, df: DataFrame, name: str = "margin") -> DataFrame:
        """Add the margin as a column with the given name."""
        contributions_df = self.with_contributions(df)
        return contributions_df.drop(*self.contributions.values()).withColumnRenamed(
            "margin", name
        )

    def score(self, df: DataFrame, rules: ScoringRules = DEPLOYED) -> DataFrame:
        """Add `margin`, `fraud_score` and `fraud_flag`."""
        return (
            self.with_margin(df)
            .withColumn("fraud_score", fraud_probability(F.col("margin")))
            .withColumn(
                "fraud_flag", fraud_flag(F.col("fraud_score"), rules.fraud_threshold)
            )
        )
