"""Observation jobs and pool tables against their DuckDB reference queries."""

import pytest

from seriesforge.plans import observation_jobs as J
from seriesforge.plans import pool_tables as P
from tests.compare import assert_frames_match, duck

CASES = [
    (J.ingest_readings, J.INGEST_READINGS_SQL, ["series_key", "ts"]),
    (J.reading_quality_report, J.READING_QUALITY_REPORT_SQL, ["reason"]),
    (J.reading_quality_by_key, J.READING_QUALITY_BY_KEY_SQL, ["series_key"]),
    (J.build_series_job, J.BUILD_SERIES_SQL, ["series_key", "pos"]),
    (J.series_index, J.SERIES_INDEX_SQL, ["series_key", "pos"]),
    (J.series_pack, J.SERIES_PACK_SQL, ["feature"]),
    (J.pack_series_job, J.PACK_SERIES_JOB_SQL, ["feature"]),
    (J.import_packed_series, J.IMPORT_PACKED_SERIES_SQL, ["feature", "pos"]),
    (P.series_unpack, P.SERIES_UNPACK_SQL, ["pack_id", "pos"]),
    (P.feature_names, P.FEATURE_NAMES_SQL, ["feature"]),
    (P.series_lookup, P.SERIES_LOOKUP_SQL, ["feature", "pos"]),
    (P.select_feature, P.SELECT_FEATURE_SQL, ["series_key", "pos"]),
    (P.select_features, P.SELECT_FEATURES_SQL, ["pack_id"]),
    (P.pack_profile, P.PACK_PROFILE_SQL, ["feature"]),
    (P.feature_lineage, P.FEATURE_LINEAGE_SQL, ["feature_id"]),
    (P.catalog_op_usage, P.CATALOG_OP_USAGE_SQL, ["op"]),
    (P.catalog_dedupe, P.CATALOG_DEDUPE_SQL, ["feature"]),
    (P.name_features, P.NAME_FEATURES_SQL, ["request_id"]),
]


@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, scale, query, sql, key):
    tables = f"{data_root}/{scale}"
    got = query(spark, tables).toPandas()
    want = duck(sql, tables)
    assert_frames_match(got, want, key, rel=1e-8, abs_=1e-9)


def test_append_series_keeps_both_sides(spark, sf001):
    got = P.append_series(spark, sf001)
    want = duck(P.APPEND_SERIES_SQL, sf001)
    assert got.count() == len(want)
    counts = {r["source"]: r["count"] for r in got.groupBy("source").count().collect()}
    assert counts == want.groupby("source").size().to_dict()
