"""DuckDB SQL equivalents of the population exploration jobs."""

from matchlens.plans.shared_sql import (
    HAS_TRAIN_FEATURES,
    COMMON_CTES,
    expand_template,
    unpivot_sql,
)
from matchlens.schema import ANOMALY_FEATURES, STATISTICS

_PER_CLASS_JOIN = "classes CROSS JOIN statistic_names LEFT JOIN population_values USING (banned, feature)"

WELCH_STATISTICS = f"""
WITH wins AS (SELECT *, (winPlace = 1)::int AS win FROM population),
moments AS (
    SELECT banned, feature, count(value) AS n, avg(value) AS mean, var_samp(value) / count(value) AS noise
    FROM ({unpivot_sql("wins", "banned", ("kills", "headshotKills", "damageDealt", "win"))}) GROUP BY ALL)
SELECT feature, a.n AS normal_n, b.n AS banned_n, a.mean AS normal_mean, b.mean AS banned_mean,
       (b.mean - a.mean) / sqrt(nullif(a.noise + b.noise, 0)) AS t_statistic,
       (a.noise + b.noise) ** 2 / nullif(a.noise ** 2 / (a.n - 1) + b.noise ** 2 / (b.n - 1), 0)
           AS degrees_of_freedom
FROM moments a JOIN moments b USING (feature) WHERE a.banned = 0 AND b.banned = 1"""

COHORT_PROFILE = f"""{COMMON_CTES}
SELECT banned, feature, count(value) AS value_count, avg(value) AS mean,
       (avg(value) - min(min(value)) OVER own) / nullif(max(max(value)) OVER own - min(min(value)) OVER own, 0)
           AS scaled_mean
FROM {_PER_CLASS_JOIN} GROUP BY banned, feature WINDOW own AS (PARTITION BY feature)"""

FEATURE_CORRELATION = f"""
WITH cells AS ({unpivot_sql("population", "row_id", (*STATISTICS, "banned"))})
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.value + b.value) AS pair_rows,
       if(isnan(corr(a.value, b.value)), NULL, corr(a.value, b.value)) AS correlation
FROM cells a JOIN cells b USING (row_id) WHERE a.feature < b.feature GROUP BY ALL"""

FEATURE_HISTOGRAM = f"""{COMMON_CTES},
ranges AS (
    SELECT feature, min(value) AS lo, max(value) AS hi FROM population_values
    WHERE value IS NOT NULL GROUP BY ALL),
binned AS (
    SELECT feature, banned, value, if(hi = lo, 0, least(19, floor(20 * (value - lo) / (hi - lo)))) AS bin_no
    FROM population_values JOIN ranges USING (feature) WHERE value IS NOT NULL)
SELECT feature, banned, bin_no::int AS bin_no, lo + bin_no * (hi - lo) / 20 AS bin_low,
       lo + (bin_no + 1) * (hi - lo) / 20 AS bin_high, count(value) AS row_count
FROM ranges CROSS JOIN classes CROSS JOIN range(20) bins(bin_no)
LEFT JOIN binned USING (feature, banned, bin_no) GROUP BY ALL"""

FEATURE_SUMMARY = f"""{COMMON_CTES}
SELECT banned, feature, count(value) AS value_count,
       count(population_values.feature) - count(value) AS missing_count,
       avg(value) AS mean, stddev_samp(value) AS stddev, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value
FROM {_PER_CLASS_JOIN} GROUP BY ALL"""

FILTER_OUTLIERS = f"""
WITH complete AS (SELECT * FROM population WHERE {HAS_TRAIN_FEATURES}),
quartiles AS (
    SELECT {expand_template("quantile_cont(#, 0.25) AS #_1, quantile_cont(#, 0.75) AS #_3", ANOMALY_FEATURES)} FROM complete)
SELECT row_id, playerId, banned, damageDealt, kills, longestKill FROM complete, quartiles
WHERE {expand_template("# BETWEEN #_1 - 1.5 * (#_3 - #_1) AND #_3 + 1.5 * (#_3 - #_1)", ANOMALY_FEATURES, " AND ")}"""

PLAYER_ANOMALY_FLAGS = f"""
WITH known AS (
    SELECT row_id, playerId, {expand_template("if(isnan(#::double), NULL, #::double) AS #", ANOMALY_FEATURES)} FROM population),
limits AS (SELECT playerId, {expand_template("quantile_cont(#, 0.99) AS #_p99", ANOMALY_FEATURES)} FROM known GROUP BY ALL)
SELECT row_id, limits.*, {expand_template("coalesce(# >= #_p99, false) AS #_anomaly", ANOMALY_FEATURES)}
FROM known JOIN limits USING (playerId)"""

BANNED_ANOMALY_MATRIX = f"""{COMMON_CTES},
baseline AS (
    SELECT feature, avg(value) AS mean, stddev_samp(value) AS spread FROM population_values
    WHERE banned = 0 GROUP BY ALL)
SELECT playerId, feature, count(value) AS value_count, avg(value) AS player_mean,
       (avg(value) - mean) / nullif(spread, 0) AS z_score
FROM population_values LEFT JOIN baseline USING (feature)
WHERE banned = 1 AND playerId IS NOT NULL GROUP BY playerId, feature, mean, spread"""

SURVIVAL_KILLS_GRID = """
SELECT banned, floor(timeSurvived / 60)::bigint AS survived_minutes, kills, count(*) AS row_count
FROM population WHERE timeSurvived IS NOT NULL AND kills IS NOT NULL GROUP BY ALL"""
