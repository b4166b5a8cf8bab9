"""Visit reports without a SQL statement of their own: nested values, maps,
record view, inventory and approximate aggregates within their error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewright.plans import inventory, visits

from .oracle import duck


def test_location_struct_round_trip(spark, odd_dir):
    out = visits.location_struct(spark, odd_dir)
    raw = visits.visit_dedupe(spark, odd_dir)
    joined = out.join(raw, "visit_id")
    assert out.count() == raw.count()
    bad = joined.filter(~F.col("place.city").eqNullSafe(F.col("city"))
                        | ~F.col("place_country").eqNullSafe(F.col("country"))
                        | F.col("place").isNull())
    assert bad.count() == 0


def test_city_count_map(spark, odd_dir):
    con = duck(odd_dir)
    want = {}
    for country, city, n in con.execute(
            "SELECT lower(trim(country)), city, count(DISTINCT visit_id) FROM ad_visits "
            "GROUP BY 1, 2").fetchall():
        want.setdefault(country, {})[city] = n
    for r in visits.city_count_map(spark, odd_dir).collect():
        per = want[r["country"]]
        assert r["city_visits"] == {c: n for c, n in per.items() if c is not None}
        assert r["cities"] == sorted(r["city_visits"])
        assert r["with_total"]["(all)"] == sum(per.values())
        assert len(r["with_total"]) == len(r["city_visits"]) + (0 if "(all)" in per else 1)


def test_record_view_of_first_visit(spark, odd_dir):
    rows = visits.record_view(spark, odd_dir).collect()
    assert [r["position"] for r in rows] == list(range(1, 12))
    first = visits.visits(spark, odd_dir).orderBy("visit_id").first()
    names = visits.VISIT_COLUMNS[1:]
    assert [r["column_name"] for r in rows] == names
    by_name = {r["column_name"]: r["value"] for r in rows}
    assert by_name["ad_topic_line"] == first["ad_topic_line"]
    assert float(by_name["daily_time_spent_on_site"]) == first["daily_time_spent_on_site"]
    assert by_name["visit_ts"].startswith(first["visit_ts"].strftime("%Y-%m-%d %H:%M:%S"))


def test_schema_profile(spark, odd_dir):
    prof = inventory.schema_profile(spark, odd_dir).collect()
    con = duck(odd_dir)
    ad = {r["column_name"]: r for r in prof if r["table_name"] == "ad_visits"}
    assert ad["visit_id"]["data_type"] == "bigint" and ad["visit_ts"]["data_type"] == "timestamp_ntz"
    assert ad["visit_id"]["position"] == 0
    assert ad["age"]["non_null"] == con.execute("SELECT count(age) FROM ad_visits").fetchone()[0]
    assert len({r["table_name"] for r in prof}) == 8


def _within_rank(values, v, q, n):
    ordered = sorted(values)
    positions = [i + 1 for i, x in enumerate(ordered) if x == v]
    return any(abs(r / n - q) <= 0.01 + 1 / n for r in positions)


def test_approx_distinct_cities_within_bounds(spark, mid_dir):
    con = duck(mid_dir)
    exact = dict(con.execute("SELECT lower(trim(country)), count(DISTINCT city) FROM ad_visits "
                             "GROUP BY 1").fetchall())
    for r in visits.approx_distinct_cities(spark, mid_dir).collect():
        assert abs(r["approx_cities"] - exact[r["country"]]) <= 0.05 * exact[r["country"]] + 2


def test_country_with_blank_headlines_has_an_empty_list(spark, small_dir, workdir):
    rows = visits.visits(spark, small_dir).limit(3).withColumns(
        {"country": F.lit("Nowhere"), "ad_topic_line": F.lit("  ")})
    rows.write.parquet(f"{workdir}/ad_visits.parquet")
    assert [tuple(r) for r in visits.topic_unique_words(spark, workdir).collect()] == [("nowhere", 0, [])]
