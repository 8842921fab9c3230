import random


from dossier import jobs
from dossier.plans.positions import with_position, with_running_start
from tests.conftest import rows_of


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_positions_follow_the_order_across_partitions(spark):
    random.seed(3)
    values = [(i, random.randint(0, 50)) for i in range(2000)]
    df = spark.createDataFrame(values, "id bigint, v int").repartition(7)
    got = sorted((r["position"], r["v"], r["id"]) for r in with_position(df, ["v", "id"], num_partitions=5).collect())
    expected = sorted(values, key=lambda x: (x[1], x[0]))
    assert [p for p, _, _ in got] == list(range(1, 2001))
    assert [(i, v) for _, v, i in got] == expected


def test_running_start_is_an_exclusive_prefix_sum(spark):
    rows = [(i, (i * 7) % 13) for i in range(500)]
    df = spark.createDataFrame(rows, "id bigint, n bigint")
    got = {r["id"]: r["start"] for r in with_running_start(df, ["id"], "n", num_partitions=6).collect()}
    total = 0
    for i, n in rows:
        assert got[i] == total
        total += n


def test_filters_reach_the_scan_and_no_python_udf(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for df in (
        jobs.operator_medical_history(spark, root),
        jobs.assignments_ending_after(spark, root),
        jobs.successful_agent_missions(spark, root),
        jobs.integrity_audit(spark, root),
    ):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    medical = jobs.operator_medical_history(spark, root)._jdf.queryExecution().sparkPlan().toString()
    assert "PushedFilters: [IsNotNull(date_to), LessThan(date_to" in medical
    for df in (jobs.agents_of_person(spark, root), jobs.agent_equipment(spark, root)):
        assert "EqualTo(name," in df._jdf.queryExecution().sparkPlan().toString()


def test_sorted_listing_has_no_single_partition_window(spark, data_dir):
    """Only the per-partition row counts (one row per partition) may meet in one task.

    The offsets of the partitions are a running sum over those counts; the table's own rows must
    never be gathered into a single partition.
    """
    df = jobs.missions_by_name(spark, f"{data_dir}/sf0.01")
    lines = df._jdf.queryExecution().executedPlan().toString().splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    for i in singles:
        child = lines[i + 1]
        assert "HashAggregate" in child and "count(1)" in child and "__part" in child, child
    data_scans = [line for line in lines if "Scan" in line and "mission_id" in line]
    assert data_scans


def test_typed_tables_of_the_raw_load_push_the_time_range_to_the_scan(spark, data_dir, scratch):
    """Tables written by the raw load keep result times typed; reading them back must not parse
    text again, and the closed time range must reach the Parquet scan."""
    root = f"{data_dir}/sf0.01"
    jobs.load_raw_database(spark, root, f"{scratch}/load")
    typed = f"{scratch}/load/tables"
    from_typed = jobs.results_in_period(spark, typed)
    plan = from_typed._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(time" in plan and "LessThanOrEqual(time" in plan
    assert from_typed.exceptAll(jobs.results_in_period(spark, root)).count() == 0


def test_names_in_dictionary_order_with_a_collation(spark, data_dir):
    """With the Russian collation, ё sorts beside е instead of after я; ties still go by id."""
    got = jobs.agents_by_name(spark, f"{data_dir}/sf0.01", collation="ru").orderBy("position").collect()
    names = [r["name"] for r in got]
    assert [r["position"] for r in got] == list(range(1, len(got) + 1))
    binary = jobs.agents_by_name(spark, f"{data_dir}/sf0.01").orderBy("position").collect()
    assert sorted(names) == sorted(r["name"] for r in binary)
    letters = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"
    first = [n[:1].lower() for n in names if n[:1].lower() in letters]
    assert first == sorted(first, key=lambda c: letters.index(c) if c != "ё" else letters.index("е"))


def test_finished_share_shuffles_the_assignments_once(spark, data_dir):
    """The per-agent counts and the detail rows read one exchange of the distinct pairs."""
    df = jobs.successful_agent_missions(spark, f"{data_dir}/sf0.01")
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert "== Final Plan ==" in plan and "ReusedExchange" in plan
    assert plan.count("agent_mission.parquet") == 1


def test_positions_stay_dense_when_adaptive_execution_merges_ranges(spark):
    """With no partition count, neighbouring ranges are merged to the advisory size; positions
    must still follow the order with no gap or repeat."""
    conf = {
        "spark.sql.shuffle.partitions": "50",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    saved = {key: spark.conf.get(key) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        random.seed(5)
        values = [(i, random.randint(0, 30)) for i in range(5000)]
        df = spark.createDataFrame(values, "id bigint, v int").repartition(9)
        got = sorted((r["position"], r["v"], r["id"]) for r in with_position(df, ["v", "id"]).collect())
    finally:
        for key, value in saved.items():
            spark.conf.set(key, value)
    assert [p for p, _, _ in got] == list(range(1, 5001))
    assert [(i, v) for _, v, i in got] == sorted(values, key=lambda x: (x[1], x[0]))


def test_command_line_runs_a_job_and_writes_its_result(spark, data_dir, scratch):
    from dossier.__main__ import main, runnable_jobs

    assert {"successful_agent_missions", "integrity_audit", "generate_database"} <= set(runnable_jobs())
    assert "delete_rows" not in runnable_jobs()
    root = f"{data_dir}/sf0.001"
    main(["agents_always_loot", root, "--out", f"{scratch}/q3"], spark)
    assert rows_of(spark.read.parquet(f"{scratch}/q3")) == rows_of(jobs.agents_always_loot(spark, root))
