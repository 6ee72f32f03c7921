from tillroll import cli


def test_from_seeded_files_to_reports(spark, small_tables, workdir, capsys):
    raw, landed, wh = f"{workdir}/raw", f"{workdir}/landed", f"{workdir}/wh"

    def run(*argv):
        assert cli.main([*argv]) == 0
        return capsys.readouterr().out

    run("seed", "--start", "2026-06-01", "--end", "2026-06-02", "--rows", "100", "--lists", small_tables, "--out", raw)
    assert "2 new files" in run("load-csv", "--inbox", raw, "--landed", landed, "--warehouse", wh)
    assert "0 new files" in run("load-csv", "--inbox", raw, "--landed", landed, "--warehouse", wh)
    assert "2026-06" not in run("catch-up", "--landed", landed, "--warehouse", wh)

    def loaded():
        return run("report", "--warehouse", wh, "--sql", "SELECT order_date, count(*), sum(revenue) FROM fact_sales GROUP BY ALL ORDER BY ALL")

    before = loaded()
    assert "2026-06-01" in before and "2026-06-02" in before
    assert "2026-06-02: " in run("run-day", "--landed", landed, "--warehouse", wh, "--ds", "2026-06-02")
    run("backfill", "--landed", landed, "--warehouse", wh, "--start", "2026-06-01", "--end", "2026-06-02", "--chunk-days", "1")
    assert loaded() == before
    assert "2026-06-01" in run("report", "--warehouse", wh)
