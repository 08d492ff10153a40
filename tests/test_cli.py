"""The command line lists and runs jobs."""

from carelake.__main__ import main


def test_list_describes_every_job(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    assert len(lines) >= 60
    assert all(len(line.split(None, 1)) == 2 for line in lines)


def test_run_prints_a_count(spark, data_dir, capsys):
    assert main(["run", "capacity_leakage", f"{data_dir}/sf0.001"]) == 0
    assert int(capsys.readouterr().out.strip().splitlines()[-1]) > 0
