from datetime import date, datetime, timedelta

import pytest

from lumbung import library, ride
from lumbung.cli import main
from tests.support.rows import copy, make_enrolment, make_loan


@pytest.mark.parametrize("setting", ["colour=red", "daily_rate=much", "term_days"])
def test_invalid_setting_exits_with_usage_error(capsys, setting):
    with pytest.raises(SystemExit):
        main(["run", "library.late_fees", setting, "--data", "nowhere"])
    assert setting.partition("=")[0] in capsys.readouterr().err


def test_missing_table_exits_with_error_message(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        main(["run", "ride.kpi_summary", "--data", str(tmp_path)])
    assert "ride_order.parquet" in capsys.readouterr().err


def test_results_can_be_saved_located_and_queried(
    data_folder, tmp_path, out_dir, capsys
):
    data_dir = data_folder(
        eksemplar=[copy(1)], peminjaman=[make_loan(1)], krs=[make_enrolment(1)]
    )
    path_args = ["--data", data_dir, "--out", out_dir]
    main(["run", "library.top_books", "ranks=1", *path_args, "months=24"])
    main(["run", "library.copy_numbering", *path_args, "--csv", str(tmp_path / "csv")])
    main(["follow", "enrolments", *path_args])
    main(["compact", out_dir, "enrolments"])
    assert "EKS-001-1-1" in "".join(
        file.read_text() for file in tmp_path.glob("csv/*.csv")
    )
    capsys.readouterr()

    join_sql = "SELECT title, label FROM top_books JOIN copy_numbering ON buku_id = eksemplar_id"
    main(["sql", join_sql, "--warehouse", out_dir])
    main(["sql", "SELECT upper(judul) FROM eksemplar", "--data", data_dir])
    main(["where", out_dir])
    stdout = capsys.readouterr().out
    assert "Book 1|EKS-001-1-1" in stdout and "BOOK 1" in stdout
    assert f"enrolments\t{out_dir}/enrolments/" in stdout


def test_as_of_today_ends_trailing_period_on_current_date(spark, data_folder, capsys):
    loan_times = [datetime.now() - timedelta(days) for days in (1, 400, 400)]
    loans = [
        make_loan(n, eksemplar_id=min(n, 2), tanggal_pinjam=loaned_at)
        for n, loaned_at in enumerate(loan_times, 1)
    ]
    data_dir = data_folder(eksemplar=[copy(1), copy(2)], peminjaman=loans)
    main(["run", "library.top_books", "as_of=today", "--data", data_dir])
    stdout = capsys.readouterr().out
    assert "Book 1" in stdout and "Book 2" not in stdout
