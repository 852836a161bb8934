"""Results do not depend on the number of shuffle partitions or the session time zone."""

from __future__ import annotations

from vendora.plans import jobs

SETTINGS = [("3", "UTC"), ("17", "America/Sao_Paulo"), ("8", "Asia/Tokyo")]


def _run(spark, folder, name):
    return sorted(map(tuple, getattr(jobs, name)(spark, folder).collect()), key=lambda r: tuple(str(v) for v in r))


def test_jobs_agree_across_partitioning_and_time_zones(spark, odd):
    original = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    names = ["orders_and_revenue_by_month", "fact_rows", "silver_reviews", "date_dimension", "customer_dimension"]
    results = []
    try:
        for partitions, zone in SETTINGS:
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append({name: _run(spark, odd, name) for name in names})
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", original[0])
        spark.conf.set("spark.sql.session.timeZone", original[1])
    for other in results[1:]:
        for name in names:
            assert other[name] == results[0][name], name
