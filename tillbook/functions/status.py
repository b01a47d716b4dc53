"""Rules for classifying customers as active, at risk or churned."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import when

from tillbook.functions.columns import ColumnOrName, as_column

ACTIVE = "Active"
AT_RISK = "At Risk"
CHURNED = "Churned"
STATUSES = (ACTIVE, AT_RISK, CHURNED)


@dataclass(frozen=True)
class ChurnPolicy:
    """Churn thresholds in days since the last order. They are exclusive: by default, day 30 is still active."""

    at_risk_days: int = 30
    churn_days: int = 90

    def __post_init__(self) -> None:
        if not 0 <= self.at_risk_days < self.churn_days:
            raise ValueError(f"expected 0 <= at_risk_days < churn_days, got {self}")

    def status(
        self, days_inactive: ColumnOrName, no_orders_status: str = CHURNED
    ) -> Column:
        """Return the churn status. A null `days_inactive` means the customer has never ordered."""
        days_inactive = as_column(days_inactive)
        return (
            when(days_inactive.isNull(), no_orders_status)
            .when(days_inactive > self.churn_days, CHURNED)
            .when(days_inactive > self.at_risk_days, AT_RISK)
            .otherwise(ACTIVE)
        )

    def status_sql(self, days_inactive: str) -> str:
        """Return the SQL equivalent of `status` for view definitions. Customers with no orders are churned."""
        return (
            f"CASE WHEN {days_inactive} <= {self.at_risk_days} THEN '{ACTIVE}' "
            f"WHEN {days_inactive} <= {self.churn_days} THEN '{AT_RISK}' ELSE '{CHURNED}' END"
        )


DEFAULT_CHURN_POLICY = ChurnPolicy()
