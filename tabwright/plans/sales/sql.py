"""DuckDB reference SQL for the expected results of the sales jobs."""

from __future__ import annotations

from tabwright.plans.sql_fragments import (
    REJECT_NULL_EXPR,
    IQR_BOUNDS,
    QUARTILE_AGGREGATES,
    repeat_template,
    f_upper_tail_sql,
    normal_two_tailed_sql,
    is_outlier_sql,
    scaled,
)

_BUILDING_LABEL = "(SELECT typedesc FROM building_codes WHERE code_list = '{0}' AND typeid = {0}typeid) AS {0}desc"
_LOOKUP_LABEL = "(SELECT {0}desc FROM {0}type codes WHERE codes.{0}typeid = parcel.{0}typeid) AS {0}desc"
_RECENCY_ROW_NUMBER = "row_number() OVER (PARTITION BY parcelid ORDER BY transactiondate DESC NULLS FIRST, id DESC)"

_SALES_WITH_PARCELS = """(SELECT sale.*, parcel.* EXCLUDE (id, parcelid),
                    coalesce(transactiondate < DATE '2017-07-01', false) AS is_train
             FROM predictions_2017 sale JOIN properties_2017 parcel ON sale.parcelid = parcel.parcelid)"""
_TRAIN_SALES = f"(SELECT * FROM {_SALES_WITH_PARCELS} WHERE is_train)"
_LOG_ERRORS = (
    f"(SELECT *, logerror AS v FROM {_SALES_WITH_PARCELS} WHERE logerror IS NOT NULL)"
)
_GROUPING_FACTORS = "unnest(['fips', 'regionidzip', 'propertylandusetypeid']) AS factor"
_AMENITY_FACTORS = "unnest(['garage', 'pool', 'hot_tub', 'fireplace']) AS factor"
_ERRORS_BY_GROUPING = f"""(
    SELECT v, {_GROUPING_FACTORS}, unnest([fips, regionidzip, propertylandusetypeid]) AS level FROM {_LOG_ERRORS}
    UNION ALL BY NAME SELECT {_GROUPING_FACTORS})"""
_ERRORS_BY_AMENITY = f"""(
    SELECT v, fips, {_AMENITY_FACTORS},
           coalesce(unnest([garagecarcnt, poolcnt, hashottuborspa, fireplacecnt]) > 0, false) AS level
    FROM {_LOG_ERRORS}
    UNION ALL BY NAME SELECT {_AMENITY_FACTORS})"""


def _f_test_sql(table: str, keys: str) -> str:
    ss_between = "sum(pow(own_mean - mean, 2))"
    ss_within = "sum(pow(v - own_mean, 2))"
    return f"""(
    SELECT *, {f_upper_tail_sql("statistic", "n_groups - 1", "n - n_groups")} AS p_value
    FROM (SELECT {keys}, count(v) AS n, count(DISTINCT level) AS n_groups,
                 if(n_groups > 1 AND bool_or(varies),
                    ({ss_between} / (n_groups - 1)) / ({ss_within} / (n - n_groups)), NULL) AS statistic
          FROM (SELECT *, avg(v) OVER own AS own_mean, avg(v) OVER (PARTITION BY {keys}) AS mean,
                       max(v) OVER own - min(v) OVER own > 1e-14 AS varies
                FROM (SELECT * REPLACE (if(level IS NULL, NULL, v) AS v) FROM {table})
                WINDOW own AS (PARTITION BY {keys}, level))
          GROUP BY {keys}))"""


def _levene_sql(table: str, keys: str) -> str:
    abs_deviation = f"abs(v - median(v) OVER (PARTITION BY {keys}, level))"
    return _f_test_sql(f"(SELECT * REPLACE ({abs_deviation} AS v) FROM {table})", keys)


def _t_test_sql(keys: str) -> str:
    return f"""(
    SELECT *, {f_upper_tail_sql("t * t", "1", "n1 + n2 - 2")} AS p_value
    FROM (SELECT {keys}, count(*) FILTER (level) AS n1, count(*) FILTER (NOT level) AS n2,
                 avg(v) FILTER (level) AS mean1, avg(v) FILTER (NOT level) AS mean2,
                 if(count(DISTINCT (level, v)) FILTER (v IS NOT NULL) > 2,
                    (mean1 - mean2) / sqrt(sum(pow(v - own_mean, 2)) / (n1 + n2 - 2) * (1 / n1 + 1 / n2)),
                    NULL) AS t
          FROM (SELECT *, avg(v) OVER (PARTITION BY {keys}, level) AS own_mean FROM {_ERRORS_BY_AMENITY})
          GROUP BY {keys}))"""


def _mann_whitney_sql(keys: str) -> str:
    return f"""(
    SELECT * EXCLUDE (ties, z), {normal_two_tailed_sql("z")} AS p_value
    FROM (SELECT {keys}, count(*) FILTER (level) AS n1, count(*) FILTER (NOT level) AS n2,
                 coalesce(sum(lowest_rank + (tied - 1) / 2) FILTER (level), 0) - n1 * (n1 + 1) / 2 AS u,
                 sum(tied * tied - 1) FILTER (v IS NOT NULL) AS ties,
                 if(n1 * n2 > 0 AND min(v) < max(v),
                    (abs(u - n1 * n2 / 2) - 0.5)
                    / sqrt(n1 * n2 / 12 * (n1 + n2 + 1 - ties / ((n1 + n2) * (n1 + n2 - 1)))),
                    NULL) AS z
          FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY v) AS lowest_rank,
                       count(*) OVER (PARTITION BY {keys}, v) AS tied FROM {_ERRORS_BY_AMENITY})
          GROUP BY {keys}))"""


def one_sample_t_test_sql(table: str, group_column: str) -> str:
    """Build one-sample t-tests of each group's ``logerror`` against the overall mean in ``table``."""
    return f"""
    SELECT *, {f_upper_tail_sql("t * t", "1", "n - 1")} AS p_value, {REJECT_NULL_EXPR}
    FROM (SELECT {group_column}, count(*) AS n, avg(logerror) AS mean, stddev_samp(logerror) AS std, overall_mean,
                 if(min(logerror) < max(logerror), (mean - overall_mean) / (std / sqrt(n)), NULL) AS t
          FROM (SELECT *, avg(logerror) OVER () AS overall_mean FROM {table})
          WHERE {group_column} IS NOT NULL GROUP BY {group_column}, overall_mean)"""


PROPERTY_WIDE_TABLE_SQL = f"""
SELECT sale.*, parcel.* EXCLUDE (id, parcelid), {_LOOKUP_LABEL.format("airconditioning")},
       {repeat_template(_BUILDING_LABEL, ["architecturalstyle", "buildingclass"])},
       {repeat_template(_LOOKUP_LABEL, ["heatingorsystem", "propertylanduse"])},
       {repeat_template(_BUILDING_LABEL, ["story", "typeconstruction"])}
FROM predictions_2017 sale JOIN properties_2017 parcel ON sale.parcelid = parcel.parcelid
WHERE latitude IS NOT NULL AND longitude IS NOT NULL"""

FIRST_ROWS_PREVIEW_SQL = (
    f"SELECT * FROM ({PROPERTY_WIDE_TABLE_SQL}) ORDER BY id LIMIT 5"
)

PROPERTY_LATEST_SALES_SQL = (
    f"SELECT * FROM ({PROPERTY_WIDE_TABLE_SQL}) QUALIFY {_RECENCY_ROW_NUMBER} = 1"
)

PROPERTY_FEATURES_SQL = f"""
SELECT id, logerror, transactiondate, bathroomcnt, bedroomcnt, calculatedfinishedsquarefeet, fips,
       coalesce(fireplacecnt, 0) AS fireplacecnt, fullbathcnt, coalesce(garagecarcnt, 0) AS garagecarcnt,
       coalesce(garagetotalsqft, 0) AS garagetotalsqft, coalesce(hashottuborspa, 0) AS hashottuborspa,
       latitude, longitude, lotsizesquarefeet, coalesce(poolcnt, 0) AS poolcnt, propertyzoningdesc,
       regionidzip, coalesce(threequarterbathnbr, 0) AS threequarterbathnbr, unitcnt, yearbuilt,
       structuretaxvaluedollarcnt, taxvaluedollarcnt, coalesce(taxdelinquencyflag, '0') AS taxdelinquencyflag,
       censustractandblock, airconditioningdesc, architecturalstyledesc, buildingclassdesc,
       heatingorsystemdesc, propertylandusedesc, storydesc, typeconstructiondesc,
       if(garagecarcnt > 0, 1, 0) AS has_garage, if(poolcnt > 0, 1, 0) AS has_pool,
       if(fireplacecnt > 0, 1, 0) AS has_fireplace
FROM ({PROPERTY_WIDE_TABLE_SQL}) WHERE propertylandusedesc = 'Single Family Residential'"""

SALES_SORTED_BY_DATE_SQL = """
SELECT row_number() OVER (ORDER BY transactiondate NULLS LAST, id) AS row_no, * FROM predictions_2017"""

LATEST_SALE_AND_COUNT_SQL = f"""
SELECT parcelid, id, logerror, transactiondate, count(*) OVER (PARTITION BY parcelid) AS n_sales
FROM predictions_2017 WHERE parcelid IS NOT NULL QUALIFY {_RECENCY_ROW_NUMBER} = 1"""

_OUTLIER_COLUMNS = [
    "logerror",
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
    "taxvaluedollarcnt",
]

REMOVE_OUTLIERS_FITTED_SQL = f"""
WITH train AS {_TRAIN_SALES}
SELECT id, is_train, {", ".join(_OUTLIER_COLUMNS)} FROM {_SALES_WITH_PARCELS} WHERE NOT {is_outlier_sql("train", _OUTLIER_COLUMNS)}"""

_COLUMNS_TO_SCALE = [
    "logerror",
    "calculatedfinishedsquarefeet",
    "taxvaluedollarcnt",
    "poolcnt",
]

MIN_MAX_SCALE_FITTED_SQL = f"""
WITH train AS {_TRAIN_SALES}
SELECT id, is_train, {", ".join(_COLUMNS_TO_SCALE)}, {repeat_template(scaled("{0}", "train", "{0}") + " AS {0}_scaled", _COLUMNS_TO_SCALE)}
FROM {_SALES_WITH_PARCELS}"""

TTEST_ONE_SAMPLE_SQL = one_sample_t_test_sql(_LOG_ERRORS, "regionidcity")

ANOVA_ONEWAY_SQL = (
    f"SELECT *, {REJECT_NULL_EXPR} FROM {_f_test_sql(_ERRORS_BY_GROUPING, 'factor')}"
)

LEVENE_TEST_SQL = f"SELECT *, p_value >= 0.05 AS equal_variance FROM {_levene_sql(_ERRORS_BY_GROUPING, 'factor')}"

TTEST_TWO_SAMPLE_SQL = f"SELECT *, {REJECT_NULL_EXPR} FROM {_t_test_sql('factor')}"

MANN_WHITNEY_U_SQL = f"SELECT *, {REJECT_NULL_EXPR} FROM {_mann_whitney_sql('factor')}"

VARIANCE_GUIDED_TESTS_SQL = f"""
SELECT *, {REJECT_NULL_EXPR}
FROM (SELECT fips, factor, means.n1, means.n2, variances.p_value AS levene_p,
             CASE WHEN levene_p >= 0.05 THEN 'ttest' WHEN levene_p < 0.05 THEN 'mann_whitney' END AS test,
             CASE test WHEN 'ttest' THEN t WHEN 'mann_whitney' THEN u END AS statistic,
             CASE test WHEN 'ttest' THEN means.p_value WHEN 'mann_whitney' THEN ranks.p_value END AS p_value
      FROM {_levene_sql(_ERRORS_BY_AMENITY, "fips, factor")} variances
      JOIN {_t_test_sql("fips, factor")} means USING (fips, factor)
      JOIN {_mann_whitney_sql("fips, factor")} ranks USING (fips, factor))"""

HISTOGRAM_BY_COUNTY_SQL = f"""
WITH errors AS (SELECT fips, v FROM {_LOG_ERRORS} WHERE fips IS NOT NULL),
counties AS (SELECT fips, count(*) AS n, min(v) AS lowest, max(v) AS highest, {QUARTILE_AGGREGATES} FROM errors GROUP BY fips),
axes AS (SELECT fips, if(lowest = highest, 0.5, 0) AS pad, lowest - pad AS lo, highest + pad AS hi,
                if(q1 = q3, 'inf'::DOUBLE, (hi - lo) * cbrt(n) / (2 * (q3 - q1))) AS by_spread,
                if(pad > 0, 1, ceil(greatest(log2(n) + 1, least(2 * sqrt(n), by_spread))))::INT AS b
         FROM counties),
counts AS (SELECT fips, least(floor((b * (v - lo)) / (hi - lo)), b - 1) AS bin, count(*) AS n
           FROM errors JOIN axes USING (fips) GROUP BY ALL)
SELECT fips, bin::INT AS bin, lo + bin * (hi - lo) / b AS bin_start,
       lo + (bin + 1) * (hi - lo) / b AS bin_end, coalesce(n, 0) AS n_sales
FROM (SELECT *, unnest(range(b)) AS bin FROM axes) LEFT JOIN counts USING (fips, bin)"""

BOX_STATS_BY_FACTOR_SQL = f"""
WITH errors AS (SELECT factor, level::BIGINT AS level, v FROM {_ERRORS_BY_AMENITY} WHERE v IS NOT NULL
                UNION ALL SELECT 'county', fips, v FROM {_LOG_ERRORS} WHERE fips IS NOT NULL),
boxes AS (SELECT factor, level, count(*) AS n, {QUARTILE_AGGREGATES}, {IQR_BOUNDS} FROM errors GROUP BY factor, level)
SELECT factor, level, n, q1, median, q3, least(q1, min(v) FILTER (v >= lower_bound)) AS whisker_low,
       greatest(q3, max(v) FILTER (v <= upper_bound)) AS whisker_high,
       count(*) FILTER (v < lower_bound OR v > upper_bound) AS n_outliers
FROM errors JOIN boxes USING (factor, level) GROUP BY factor, level, n, q1, median, q3"""
