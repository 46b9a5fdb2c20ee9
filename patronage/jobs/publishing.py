"""Write-audit-publish: a new scored table goes live only if it passes the drift checks."""

from fractions import Fraction

from pyspark.sql import DataFrame

from patronage.jobs.store import KeyedTable, Store
from patronage.operators.frames import literal_dataframe
from patronage.plans.drift import compute_drift_metrics

LIVE = KeyedTable("rfm")
CANDIDATE = KeyedTable("candidate")
AUDIT = KeyedTable("audit")

_AUDIT_SCHEMA = "check_name string, shift double, passed boolean, published boolean"


def publish_unchecked(store: Store, scores: DataFrame) -> None:
    """Publish ``scores`` to ``LIVE`` unaudited, for an initial load or to override a rejection."""
    with store.batch() as batch:
        batch.replace(LIVE, scores)


def publish_if_stable(
    store: Store, scores: DataFrame, max_drift: Fraction = Fraction(1, 5)
) -> bool:
    """Publish ``scores`` to ``LIVE`` unless any drift metric exceeds ``max_drift``.

    ``CANDIDATE`` and ``AUDIT`` are always written. All tables are committed atomically, so readers
    never see a partial table if the job fails. Returns whether the scores were published.
    """
    with store.batch() as batch:
        batch.replace(CANDIDATE, scores)
        metrics = compute_drift_metrics(batch.read(LIVE), batch.read(CANDIDATE))
        passed = {
            name: drift is None or drift <= max_drift for name, drift in metrics.items()
        }
        if published := all(passed.values()):
            batch.replace(LIVE, batch.read(CANDIDATE))
        audit_rows = [
            (name, None if drift is None else float(drift), passed[name], published)
            for name, drift in metrics.items()
        ]
        batch.replace(AUDIT, literal_dataframe(store.spark, audit_rows, _AUDIT_SCHEMA))
    return published
