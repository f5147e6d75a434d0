"""Readers and writers: ragged, quoted and CRLF text survives, stored tables replace or append.

All file contents below are made up for the tests."""

from pyspark.sql import functions as F

from feedworks.functions.user_agents import register_user_agent_view
from feedworks.sources import stored
from feedworks.sources.tables import read_delimited, read_lines, read_positional


def test_positional_read_of_ragged_lines(spark, tmp_path):
    path = tmp_path / "motels.txt"
    path.write_text("7,Sea View,PT,u,quiet, near\n8,Only\n9,A,B,C,D,E,F\n")
    got = read_positional(spark, str(path), ["id", "name", "country", "url", "comment"],
                          limit=5).collect()
    assert [tuple(r) for r in got] == [("7", "Sea View", "PT", "u", "quiet, near"),
                                       ("8", "Only", None, None, None),
                                       ("9", "A", "B", "C", "D,E,F")]


def test_quoted_csv_with_doubled_quotes_and_bad_numbers(spark, tmp_path):
    path = tmp_path / "airports.csv"
    path.write_bytes(b'"iata","airport","lat"\r\n"AAA","Big ""Main"" Field, North","40.6"\r\n'
                     b'"BBB","","NA"\r\n')
    got = read_delimited(spark, str(path), "iata string, airport string, lat double",
                         header=True).collect()
    assert [tuple(r) for r in got] == [("AAA", 'Big "Main" Field, North', 40.6), ("BBB", "", None)]


def test_tab_separated(spark, tmp_path):
    path = tmp_path / "cities.txt"
    path.write_text("1\tOne\n2\tTwo words\n")
    got = read_delimited(spark, str(path), "city_id int, city string", sep="\t").collect()
    assert [tuple(r) for r in got] == [(1, "One"), (2, "Two words")]


def test_delimited_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a", 1, 2.0), ("b", None, 1.49)], "k string, n int, p double")
    stored.write_delimited(df, str(tmp_path / "out"))
    stored.write_delimited(df, str(tmp_path / "out"))
    lines = sorted(r.value for r in read_lines(spark, str(tmp_path / "out")).collect())
    assert lines == ["a,1,2.0", "b,,1.49"]


def test_replace_append_and_materialize(spark, tmp_path):
    df = spark.createDataFrame([(1, "x"), (2, "y")], "n int, day string")
    path = str(tmp_path / "t")
    stored.replace_table(df, path, ["day"])
    stored.append_table(df.where(F.col("n") == 1), path, ["day"])
    assert spark.read.parquet(path).count() == 3
    stored.replace_table(df, path, ["day"])
    assert spark.read.parquet(path).count() == 2
    table = stored.materialize(df, "feedworks_test_table")
    assert table.count() == 2
    stored.drop_table(spark, "feedworks_test_table")
    assert not spark.catalog.tableExists("feedworks_test_table")


def test_user_agent_view_for_sql(spark):
    df = spark.createDataFrame([(1, "Mozilla/4.0 (compatible; MSIE 6.0; Windows NT 5.1)"), (2, " ")],
                               "city_id int, user_agent string")
    register_user_agent_view(df, "ua_test")
    got = spark.sql("SELECT city_id, browser, os, device FROM ua_test").collect()
    assert [tuple(r) for r in got] == [(1, "IE6", "WINDOWS_XP", "COMPUTER")]


def test_credentials_from_file_or_environment(tmp_path, monkeypatch):
    from feedworks.sources.jdbc import credentials

    # Made-up credentials for the test.
    (tmp_path / "pw").write_text("not-a-real-secret\n")
    assert credentials("loader", password_file=str(tmp_path / "pw")) == {
        "user": "loader", "password": "not-a-real-secret"}
    monkeypatch.setenv("FEEDWORKS_TEST_PASSWORD", "also-made-up")
    assert credentials("loader", password_env="FEEDWORKS_TEST_PASSWORD")["password"] == "also-made-up"


def test_cluster_settings_scale_with_input():
    from feedworks.session import cluster_conf

    small = cluster_conf(10 * 2**30, total_cores=64)
    large = cluster_conf(100 * 2**40, total_cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 192
    assert int(large["spark.sql.shuffle.partitions"]) == 100 * 2**40 // (256 * 2**20)
    assert large["spark.sql.adaptive.enabled"] == "true"
