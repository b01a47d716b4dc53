import pytest

from tests.support import settings
from tillbook.cli import build_parser, main
from tillbook.queries.index import QUERIES
from tillbook.session import build_session


def test_help_lists_every_query():
    help_text = build_parser().format_help()
    assert [name for name in QUERIES if name not in help_text] == []


def test_explicit_config_overrides_default(spark):
    assert spark.conf.get("spark.sql.adaptive.forceOptimizeSkewedJoin") == "true"
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        assert build_session().conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"


def test_passes_options_to_query_and_saves_result(spark, small_shop, tmp_path):
    output_path = str(tmp_path / "result")
    main(["customer_churn", small_shop, "--as-of", "2030-01-01", "--save", output_path])
    statuses_df = (
        spark.read.parquet(output_path)
        .dropna(subset="last_order_date")
        .select("customer_status")
        .distinct()
    )
    assert [row.customer_status for row in statuses_df.collect()] == ["Churned"]


@pytest.mark.usefixtures("spark")
def test_quality_gate_failure_sets_exit_code_and_is_logged(
    awkward_shop, empty_shop, caplog
):
    assert main(["quality_gate", empty_shop]) == 0
    assert main(["quality_gate", awkward_shop]) == 1
    assert "wrong_total" in caplog.text


@pytest.mark.usefixtures("spark")
def test_existing_output_directory_is_not_overwritten(small_shop, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        main(["sales_kpis", small_shop, "--save", str(tmp_path)])
