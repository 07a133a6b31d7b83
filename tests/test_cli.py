import pandas as pd
import pytest

from rainfare.cli import main
from rainfare.jobs import JOBS


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_job_requires_its_input_directories(capsys):
    with pytest.raises(SystemExit):
        main(["trip_csv_load"])
    assert "--input-dir" in capsys.readouterr().err


def test_prints_result_without_output_dir(spark, small_dir, capsys):
    main(["rain_rate_by_rainfall_bin", "--data-dir", small_dir])
    assert "(25.0, 188.0]" in capsys.readouterr().out


def test_writes_result_under_job_name(spark, small_dir, tmp_path):
    main(["trip_peak_hours", "--data-dir", small_dir, "--output-dir", str(tmp_path)])
    assert len(pd.read_parquet(tmp_path / "trip_peak_hours")) == 24


def test_multi_output_job_writes_its_own_tables(spark, small_dir, tmp_path):
    main(["trips_clean", "--data-dir", small_dir, "--output-dir", str(tmp_path)])
    cleaned, report = (
        pd.read_parquet(tmp_path / name) for name in ("trips_clean", "cleaning_report")
    )
    assert len(cleaned) == report.n_kept[0]
    assert (
        cleaned.imputed_column.count()
        == report.n_fares_imputed[0] + report.n_passengers_imputed[0]
    )
