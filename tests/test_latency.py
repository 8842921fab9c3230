"""Latency analytics on a small made-up request log, against plain Python arithmetic."""

from decimal import ROUND_HALF_UP, Decimal

from dossier.operators import latency

# Made-up log: (request_id, config, run, worker, tick, latency_ms); one unanswered request and
# one request without a tick are included.
LOG = [
    (1, "plain", 1, 10, 0, Decimal("1.00")),
    (2, "plain", 1, 10, 0, Decimal("2.00")),
    (3, "plain", 1, 11, 1, Decimal("4.50")),
    (4, "plain", 1, 11, 1, None),
    (5, "plain", 2, 10, 0, Decimal("3.25")),
    (6, "indexed", 1, 12, 0, Decimal("0.10")),
    (7, "indexed", 1, 13, None, Decimal("0.20")),
    (8, "prepared", 2, 14, 2, Decimal("0.05")),
]
SCHEMA = "request_id bigint, config string, run int, worker bigint, tick int, latency_ms decimal(12,2)"


def _round(x):
    return Decimal(x).quantize(Decimal("0.001"), rounding=ROUND_HALF_UP)


def expected_by_concurrency():
    per_worker = {}
    for _, config, run, worker, _, ms in LOG:
        if ms is not None:
            per_worker.setdefault((config, run, worker), []).append(ms)
    per_run = {}
    for (config, run, _), values in per_worker.items():
        per_run.setdefault((config, run), []).append(sum(values) / len(values))
    return {key: (len(means), _round(sum(means) / len(means))) for key, means in per_run.items()}


def test_concurrency_means_are_unweighted_means_of_worker_means(spark):
    log = spark.createDataFrame(LOG, SCHEMA)
    got = {(r["config"], r["run"]): (r["workers"], r["mean_ms"]) for r in latency.latency_by_concurrency(log).collect()}
    assert got == expected_by_concurrency()


def test_concurrency_series_has_one_column_per_configuration(spark):
    log = spark.createDataFrame(LOG, SCHEMA)
    wide = latency.concurrency_series(log)
    assert wide.columns == ["run", "plain", "indexed", "prepared"]
    expected = expected_by_concurrency()
    for row in wide.collect():
        for config in latency.CONFIGS:
            want = expected.get((config, row["run"]))
            assert row[config] == (want[1] if want else None)
