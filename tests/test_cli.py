import pytest

from tests.helpers import collect_sorted_rows
from textlens.cli import find_jobs, main, override_setting
from textlens.config import DEFAULTS


def test_override_setting_updates_nested_parameters():
    config = override_setting(
        override_setting(DEFAULTS, "count_network.hidden", "[8, 4]"),
        "feed.interval",
        "1 minute",
    )
    assert config.count_network.hidden == (8, 4) and config.feed.interval == "1 minute"


@pytest.mark.parametrize(
    "name", ["forest.trees", "random_forest.leaves", "max_length.unit"]
)
def test_override_setting_rejects_unknown_parameters(name):
    with pytest.raises(ValueError, match="unknown parameter"):
        override_setting(DEFAULTS, name, "1")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(find_jobs()) <= set(capsys.readouterr().out.split())


def test_job_applies_overrides_store_and_output_options(spark, odd_dir, tmp_path):
    storage_args = [
        "--store",
        str(tmp_path / "store"),
        "--version",
        "trial",
        "--output",
        str(tmp_path / "result"),
    ]
    main(["clean_letters", odd_dir, "--set", "max_length=1", *storage_args])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "pk_id"
    ) == [(6,), (22,)]
    assert (tmp_path / "store" / "trial" / "cleaned_letters").is_dir()
