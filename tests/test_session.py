from eventpulse.session import run_concurrently, configured

OPTION = "spark.eventpulse.madeUpOption"


def test_config_stays_set_until_last_overlapping_context_exits(spark):
    first, second = (configured(spark, {OPTION: "on"}) for _ in range(2))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(OPTION) == "on"
    assert spark.conf.get(OPTION, None) is None


def test_run_concurrently_preserves_input_order(spark):
    assert run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
