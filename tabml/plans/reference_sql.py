"""Reference SQL (DuckDB dialect) stating what many jobs return.

Each constant reads the input tables as views named after them.  The SQL is
written independently of the Spark plans - AUC, for instance, is the
Mann-Whitney rank sum here and a prefix scan in Spark - so the tests can
compare the two.  ``REFERENCE_SQL`` maps job names to their SQL.
"""

from __future__ import annotations

# Distinct delivered rows with the positive-class raw score and probability.
_SCORED = """
scored AS (
  SELECT DISTINCT * FROM scored_rows
),
scores AS (
  SELECT run_uuid, person_id, scored_at, label, prediction,
         raw_prediction[2] AS score, probability[2] AS probability_1
  FROM scored
),
kept AS (
  SELECT * FROM scores
  WHERE label IS NOT NULL AND isfinite(label) AND score IS NOT NULL AND isfinite(score)
)"""


def _mann_whitney(source: str, keys: str, score: str = "score") -> str:
    """AUC per group from average ranks (ties share their mean rank)."""
    return f"""
ranked AS (
  SELECT {keys}, label,
         RANK() OVER (PARTITION BY {keys} ORDER BY {score})
           + (COUNT(*) OVER (PARTITION BY {keys}, {score}) - 1) / 2.0 AS mid_rank
  FROM {source}
),
rank_sums AS (
  SELECT {keys},
         COUNT(*) FILTER (WHERE label = 1.0) AS positives,
         COUNT(*) FILTER (WHERE label = 0.0) AS negatives,
         SUM(mid_rank) FILTER (WHERE label = 1.0) AS pos_rank_sum
  FROM ranked GROUP BY {keys}
),
aucs AS (
  SELECT {keys}, positives::BIGINT AS positives, negatives::BIGINT AS negatives,
         CASE WHEN positives = 0 OR negatives = 0 THEN NULL
              ELSE (pos_rank_sum - positives * (positives + 1) / 2.0)
                   / (positives::DOUBLE * negatives) END AS auc
  FROM rank_sums
)"""


# Current census row per person: latest load, then hours, income, the rest.
_CURRENT = """
current_census AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (
      PARTITION BY person_id
      ORDER BY loaded_at DESC, hours_per_week DESC NULLS LAST, income DESC NULLS LAST,
               batch_id DESC, age DESC NULLS LAST, workclass DESC NULLS LAST,
               fnlwgt DESC NULLS LAST, education DESC NULLS LAST,
               education_num DESC NULLS LAST, marital_status DESC NULLS LAST,
               occupation DESC NULLS LAST, relationship DESC NULLS LAST,
               race DESC NULLS LAST, sex DESC NULLS LAST, capital_gain DESC NULLS LAST,
               capital_loss DESC NULLS LAST, native_country DESC NULLS LAST) AS rn
    FROM census_records)
  WHERE rn = 1
)"""

_MODEL = _CURRENT + """,
labelled AS (
  SELECT *, CASE regexp_replace(upper(trim(income)), '\\.$', '')
              WHEN '>50K' THEN 1.0::DOUBLE WHEN '<=50K' THEN 0.0::DOUBLE END AS label
  FROM current_census
),
model_rows AS (
  SELECT person_id, label, age, fnlwgt, education_num, capital_gain, capital_loss,
         hours_per_week, workclass, education, relationship, race, sex
  FROM labelled
  WHERE label IS NOT NULL
    AND age IS NOT NULL AND fnlwgt IS NOT NULL AND education_num IS NOT NULL
    AND capital_gain IS NOT NULL AND capital_loss IS NOT NULL AND hours_per_week IS NOT NULL
    AND workclass IS NOT NULL AND education IS NOT NULL AND relationship IS NOT NULL
    AND race IS NOT NULL AND sex IS NOT NULL
    AND age >= 0 AND fnlwgt >= 0 AND education_num >= 0 AND capital_gain >= 0
    AND capital_loss >= 0 AND hours_per_week >= 0
),
split_rows AS (
  SELECT *,
    CASE WHEN CAST('0x' || substr(md5('split:100:' || CAST(person_id AS VARCHAR)), 1, 8)
                   AS BIGINT) % 100 < 70 THEN 'train' ELSE 'test' END AS split,
    CAST('0x' || substr(md5('fold:100:' || CAST(person_id AS VARCHAR)), 1, 8) AS BIGINT)
      % 3 AS fold_hash
  FROM model_rows
),
model_split AS (
  SELECT * EXCLUDE (fold_hash),
         CASE WHEN split = 'train' THEN CAST(fold_hash AS INTEGER) END AS fold
  FROM split_rows
),
train AS (SELECT * FROM model_split WHERE split = 'train'),
train_categories AS (
  SELECT 'workclass' AS feature, workclass AS category, label, person_id FROM train
  UNION ALL SELECT 'education', education, label, person_id FROM train
  UNION ALL SELECT 'relationship', relationship, label, person_id FROM train
  UNION ALL SELECT 'race', race, label, person_id FROM train
  UNION ALL SELECT 'sex', sex, label, person_id FROM train
),
category_index AS (
  SELECT feature, category, COUNT(*) AS rows,
         CAST(ROW_NUMBER() OVER (PARTITION BY feature ORDER BY COUNT(*) DESC, category) - 1
              AS INTEGER) AS idx
  FROM train_categories GROUP BY feature, category
),
feature_widths AS (
  SELECT feature, COUNT(*) - 1 AS width,
         CASE feature WHEN 'workclass' THEN 0 WHEN 'education' THEN 1
              WHEN 'relationship' THEN 2 WHEN 'race' THEN 3 ELSE 4 END AS pos
  FROM category_index GROUP BY feature
),
feature_offsets AS (
  SELECT feature, width,
         COALESCE(SUM(width) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
                  0) AS offset_
  FROM feature_widths
),
slot_layout AS (
  SELECT CAST(o.offset_ + c.idx AS INTEGER) AS slot, c.feature, c.category
  FROM category_index c JOIN feature_offsets o USING (feature)
  WHERE c.idx < o.width
  UNION ALL
  SELECT CAST((SELECT SUM(width) FROM feature_widths) + n.i AS INTEGER), n.feature, NULL
  FROM (VALUES (0, 'age'), (1, 'fnlwgt'), (2, 'education_num'), (3, 'capital_gain'),
               (4, 'capital_loss'), (5, 'hours_per_week')) AS n(i, feature)
)"""

EXTRACT_SCORES_SQL = f"""WITH {_SCORED}
SELECT run_uuid, person_id, scored_at, label, score, probability_1 FROM scores"""

FINITE_SCORE_FILTER_SQL = f"""WITH {_SCORED}
SELECT run_uuid, COUNT(*) AS rows_in,
       COUNT(*) FILTER (WHERE label IS NULL) AS no_label,
       COUNT(*) FILTER (WHERE label IS NOT NULL
                        AND NOT (isfinite(label) AND score IS NOT NULL AND isfinite(score)))
         AS nonfinite,
       COUNT(*) FILTER (WHERE label IS NOT NULL AND isfinite(label)
                        AND score IS NOT NULL AND isfinite(score)) AS rows_kept
FROM scores GROUP BY run_uuid"""

AUC_PER_RUN_SQL = f"""WITH {_SCORED}, {_mann_whitney("kept", "run_uuid")}
SELECT run_uuid, positives, negatives, auc FROM aucs"""

DAILY_AUC_PER_RUN_SQL = f"""WITH {_SCORED},
kept_days AS (SELECT *, CAST(scored_at AS DATE) AS day FROM kept),
{_mann_whitney("kept_days", "run_uuid, day")}
SELECT run_uuid, day, positives, negatives, auc FROM aucs"""

AUC_WITH_NONFINITE_SCORES_SQL = f"""WITH {_SCORED},
labelled AS (SELECT * FROM scores WHERE label IS NOT NULL),
{_mann_whitney("labelled", "run_uuid")}
SELECT a.run_uuid, a.positives, a.negatives,
       (SELECT COUNT(*) FROM labelled l WHERE l.run_uuid = a.run_uuid
          AND NOT isfinite(l.score))::BIGINT AS nonfinite,
       a.auc
FROM aucs a"""

AUC_RAW_VS_PROBABILITY_SQL = f"""WITH {_SCORED},
both_kept AS (SELECT * FROM kept WHERE probability_1 IS NOT NULL AND isfinite(probability_1)),
raw_ranked AS (
  SELECT run_uuid, label,
         RANK() OVER (PARTITION BY run_uuid ORDER BY score)
           + (COUNT(*) OVER (PARTITION BY run_uuid, score) - 1) / 2.0 AS r_raw,
         RANK() OVER (PARTITION BY run_uuid ORDER BY probability_1)
           + (COUNT(*) OVER (PARTITION BY run_uuid, probability_1) - 1) / 2.0 AS r_prob
  FROM both_kept
),
sums AS (
  SELECT run_uuid, COUNT(*) AS n,
         COUNT(*) FILTER (WHERE label = 1.0) AS p, COUNT(*) FILTER (WHERE label = 0.0) AS q,
         SUM(r_raw) FILTER (WHERE label = 1.0) AS s_raw,
         SUM(r_prob) FILTER (WHERE label = 1.0) AS s_prob
  FROM raw_ranked GROUP BY run_uuid
),
res AS (
  SELECT run_uuid, n,
         CASE WHEN p = 0 OR q = 0 THEN NULL ELSE (s_raw - p * (p + 1) / 2.0) / (p::DOUBLE * q) END
           AS auc_raw,
         CASE WHEN p = 0 OR q = 0 THEN NULL ELSE (s_prob - p * (p + 1) / 2.0) / (p::DOUBLE * q) END
           AS auc_probability
  FROM sums
)
SELECT r.run_uuid, t.run_name, r.n::BIGINT AS rows, r.auc_raw, r.auc_probability,
       r.auc_probability - r.auc_raw AS gap
FROM res r LEFT JOIN tracked_runs t USING (run_uuid)"""

ROC_CURVE_PER_RUN_SQL = f"""WITH {_SCORED},
hist AS (
  SELECT run_uuid, score, COUNT(*) FILTER (WHERE label = 1.0) AS pos,
         COUNT(*) FILTER (WHERE label = 0.0) AS neg
  FROM kept GROUP BY run_uuid, score
),
cum AS (
  SELECT run_uuid, score AS threshold,
         SUM(pos) OVER w AS tp, SUM(neg) OVER w AS fp,
         SUM(pos) OVER (PARTITION BY run_uuid) AS p_all,
         SUM(neg) OVER (PARTITION BY run_uuid) AS n_all
  FROM hist
  WINDOW w AS (PARTITION BY run_uuid ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
pts AS (
  SELECT run_uuid, threshold, tp, fp, p_all, n_all FROM cum
  UNION ALL
  SELECT DISTINCT run_uuid, 'Infinity'::DOUBLE, 0, 0, p_all, n_all FROM cum
)
SELECT run_uuid, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
       CASE WHEN p_all = 0 THEN NULL ELSE tp / p_all::DOUBLE END AS tpr,
       CASE WHEN n_all = 0 THEN NULL ELSE fp / n_all::DOUBLE END AS fpr
FROM pts"""

ROC_CURVE_DROP_INTERMEDIATE_SQL = f"""WITH {_SCORED},
hist AS (
  SELECT run_uuid, score, COUNT(*) FILTER (WHERE label = 1.0) AS pos,
         COUNT(*) FILTER (WHERE label = 0.0) AS neg
  FROM kept GROUP BY run_uuid, score
),
cum AS (
  SELECT run_uuid, score AS threshold, pos, neg,
         SUM(pos) OVER w AS tp, SUM(neg) OVER w AS fp,
         LEAD(pos) OVER o AS next_pos, LEAD(neg) OVER o AS next_neg,
         ROW_NUMBER() OVER o AS position,
         SUM(pos) OVER (PARTITION BY run_uuid) AS p_all,
         SUM(neg) OVER (PARTITION BY run_uuid) AS n_all
  FROM hist
  WINDOW w AS (PARTITION BY run_uuid ORDER BY score DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         o AS (PARTITION BY run_uuid ORDER BY score DESC)
),
pts AS (
  SELECT run_uuid, threshold, tp, fp, p_all, n_all FROM cum
  WHERE NOT (position > 1 AND next_pos IS NOT NULL AND pos = next_pos AND neg = next_neg)
  UNION ALL
  SELECT DISTINCT run_uuid, 'Infinity'::DOUBLE, 0, 0, p_all, n_all FROM cum
)
SELECT run_uuid, threshold, tp::BIGINT AS tp, fp::BIGINT AS fp,
       CASE WHEN p_all = 0 THEN NULL ELSE tp / p_all::DOUBLE END AS tpr,
       CASE WHEN n_all = 0 THEN NULL ELSE fp / n_all::DOUBLE END AS fpr
FROM pts"""

CONFUSION_MATRIX_PER_RUN_SQL = f"""WITH {_SCORED}
SELECT run_uuid,
       COUNT(*) FILTER (WHERE prediction = 1.0 AND label = 1.0) AS tp,
       COUNT(*) FILTER (WHERE prediction = 1.0 AND label = 0.0) AS fp,
       COUNT(*) FILTER (WHERE prediction = 0.0 AND label = 0.0) AS tn,
       COUNT(*) FILTER (WHERE prediction = 0.0 AND label = 1.0) AS fn,
       (COUNT(*) FILTER (WHERE prediction = 1.0 AND label = 1.0)
        + COUNT(*) FILTER (WHERE prediction = 0.0 AND label = 0.0)) / COUNT(*)::DOUBLE AS accuracy
FROM scores WHERE label IS NOT NULL GROUP BY run_uuid"""

CALIBRATION_BY_DECILE_SQL = f"""WITH {_SCORED}
SELECT run_uuid, CAST(LEAST(FLOOR(probability_1 * 10), 9) AS INTEGER) AS band,
       COUNT(*) AS rows, AVG(probability_1) AS mean_probability,
       AVG(CASE WHEN label = 1.0 THEN 1.0 ELSE 0.0 END) AS positive_rate
FROM scores
WHERE label IS NOT NULL AND probability_1 IS NOT NULL AND NOT isnan(probability_1)
GROUP BY ALL"""

AUC_BY_SEGMENT_SQL = f"""WITH {_SCORED}, {_CURRENT},
segmented AS (
  SELECT k.*, COALESCE(CASE WHEN upper(trim(c.sex)) = '?' THEN NULL ELSE upper(trim(c.sex)) END,
                       'UNKNOWN') AS segment
  FROM kept k LEFT JOIN current_census c USING (person_id)
),
{_mann_whitney("segmented", "run_uuid, segment")}
SELECT run_uuid, segment, positives, negatives, auc FROM aucs"""

_LATEST_METRICS = """
latest_metrics AS (
  SELECT run_uuid, key,
         arg_max(CASE WHEN is_nan THEN 'NaN'::DOUBLE ELSE value END,
                 (logged_at, step, CASE WHEN is_nan THEN 'NaN'::DOUBLE ELSE value END)) AS value,
         max(logged_at) AS logged_at, CAST(COUNT(*) AS INTEGER) AS times
  FROM run_metrics GROUP BY run_uuid, key
),
latest_auc AS (SELECT run_uuid, value AS auc FROM latest_metrics WHERE key = 'auc'),
algorithms AS (
  SELECT run_uuid, max(value) AS algorithm FROM run_params WHERE key = 'Algorithm'
  GROUP BY run_uuid
)"""

LATEST_METRIC_PER_RUN_SQL = f"""WITH {_LATEST_METRICS}
SELECT run_uuid, key, value, logged_at, times FROM latest_metrics"""

AUC_AUDIT_LOGGED_VS_SCORED_SQL = f"""WITH {_SCORED}, {_mann_whitney("kept", "run_uuid")},
{_LATEST_METRICS}
SELECT t.run_uuid, l.auc AS logged_auc, a.auc AS scored_auc,
       abs(l.auc - a.auc) AS abs_diff, abs(l.auc - a.auc) <= 0.005 AS agrees
FROM tracked_runs t JOIN latest_auc l USING (run_uuid) JOIN aucs a USING (run_uuid)
WHERE t.parent_run_uuid IS NULL AND NOT isnan(l.auc) AND a.auc IS NOT NULL"""

COMPARE_RUNS_SQL = f"""WITH {_LATEST_METRICS}
SELECT t.experiment_id, e.name AS experiment_name, t.run_uuid, g.algorithm, l.auc,
       CAST(ROW_NUMBER() OVER (PARTITION BY t.experiment_id ORDER BY l.auc DESC, t.run_uuid)
            AS INTEGER) AS rank
FROM tracked_runs t JOIN latest_auc l USING (run_uuid)
LEFT JOIN experiment_dirs e USING (experiment_id) LEFT JOIN algorithms g USING (run_uuid)
WHERE t.parent_run_uuid IS NULL AND t.status = 'FINISHED' AND t.lifecycle_stage = 'active'
  AND NOT isnan(l.auc)"""

COMPARE_RUNS_BY_TAG_SQL = f"""WITH {_LATEST_METRICS}
SELECT t.run_uuid, t.experiment_id, g.algorithm, t.status, l.auc,
       CAST(ROW_NUMBER() OVER (ORDER BY l.auc DESC, t.run_uuid) AS INTEGER) AS rank
FROM tracked_runs t JOIN latest_auc l USING (run_uuid) LEFT JOIN algorithms g USING (run_uuid)
WHERE t.parent_run_uuid IS NULL AND l.auc >= 0.8 AND NOT isnan(l.auc)
  AND t.run_uuid IN (SELECT run_uuid FROM run_tags WHERE key = 'version' AND value = '0.0.1')"""

EXPERIMENT_STATUS_SUMMARY_SQL = f"""WITH {_LATEST_METRICS},
main AS (SELECT * FROM tracked_runs WHERE parent_run_uuid IS NULL)
SELECT e.experiment_id, e.name, e.lifecycle_stage,
  (SELECT COUNT(*) FROM main m WHERE m.experiment_id = e.experiment_id
     AND m.status = 'FINISHED') AS finished,
  (SELECT COUNT(*) FROM main m WHERE m.experiment_id = e.experiment_id
     AND m.status = 'FAILED') AS failed,
  (SELECT COUNT(*) FROM main m WHERE m.experiment_id = e.experiment_id
     AND m.status = 'RUNNING') AS running,
  (SELECT COUNT(*) FROM main m WHERE m.experiment_id = e.experiment_id
     AND m.status = 'KILLED') AS killed,
  (SELECT COUNT(*) FROM tracked_runs c WHERE c.experiment_id = e.experiment_id
     AND c.parent_run_uuid IS NOT NULL) AS candidates,
  (SELECT max(l.auc) FROM main m JOIN latest_auc l USING (run_uuid)
     WHERE m.experiment_id = e.experiment_id AND m.status = 'FINISHED'
       AND NOT isnan(l.auc)) AS best_auc,
  (SELECT max(r.start_time) FROM tracked_runs r WHERE r.experiment_id = e.experiment_id)
     AS last_start
FROM experiment_dirs e"""

FAILED_RUN_AUDIT_SQL = f"""WITH {_LATEST_METRICS},
audit AS (
  SELECT t.run_uuid, t.experiment_id, t.status,
    list_sort(list_filter([
      CASE WHEN t.status = 'FAILED' THEN 'failed' END,
      CASE WHEN t.status = 'KILLED' THEN 'killed' END,
      CASE WHEN t.status = 'RUNNING' THEN 'running' END,
      CASE WHEN t.end_time IS NULL THEN 'no_end_time' END,
      CASE WHEN g.algorithm IS NULL THEN 'no_algorithm' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM latest_auc l WHERE l.run_uuid = t.run_uuid
                            AND NOT isnan(l.auc)) THEN 'no_auc' END,
      CASE WHEN NOT EXISTS (SELECT 1 FROM stage_metadata s
                            WHERE starts_with(s.path, t.artifact_uri || '/model/'))
           THEN 'no_model' END], lambda x: x IS NOT NULL)) AS issues
  FROM tracked_runs t LEFT JOIN algorithms g USING (run_uuid)
  WHERE t.parent_run_uuid IS NULL
)
SELECT * FROM audit WHERE len(issues) > 0"""

_TRIALS = """
candidates AS (
  SELECT run_uuid, parent_run_uuid,
         CAST(ROW_NUMBER() OVER (PARTITION BY parent_run_uuid ORDER BY start_time, run_uuid) - 1
              AS INTEGER) AS candidate
  FROM tracked_runs WHERE parent_run_uuid IS NOT NULL
),
fold_metrics AS (
  SELECT run_uuid, CAST(step AS INTEGER) AS fold,
         arg_max(CASE WHEN is_nan THEN 'NaN'::DOUBLE ELSE value END,
                 (logged_at, CASE WHEN is_nan THEN 'NaN'::DOUBLE ELSE value END)) AS auc
  FROM run_metrics WHERE key = 'areaUnderROC' GROUP BY run_uuid, step
),
param_maps AS (
  SELECT run_uuid, map_from_entries(list((key, value))) AS params
  FROM (SELECT DISTINCT run_uuid, key, value FROM run_params) GROUP BY run_uuid
),
trials AS (
  SELECT c.parent_run_uuid AS run_id, c.candidate, f.fold,
         COALESCE(p.params, MAP {}::MAP(VARCHAR, VARCHAR)) AS params, f.auc
  FROM candidates c JOIN fold_metrics f USING (run_uuid) LEFT JOIN param_maps p USING (run_uuid)
),
summary AS (
  SELECT run_id, candidate, CAST(COUNT(*) AS INTEGER) AS folds,
         CAST(COUNT(*) FILTER (WHERE isnan(auc)) AS INTEGER) AS nan_folds,
         CASE WHEN COUNT(*) FILTER (WHERE isnan(auc)) > 0 THEN 'NaN'::DOUBLE ELSE AVG(auc) END
           AS mean_auc,
         CASE WHEN COUNT(*) FILTER (WHERE isnan(auc)) > 0 THEN 'NaN'::DOUBLE
              ELSE STDDEV_POP(auc) END AS std_auc,
         any_value(params) AS params
  FROM trials GROUP BY run_id, candidate
)"""

CV_TRIALS_FROM_STORE_SQL = f"""WITH {_TRIALS}
SELECT run_id, candidate, fold, params, auc FROM trials"""

CV_CANDIDATE_SUMMARY_SQL = f"""WITH {_TRIALS}
SELECT run_id, candidate, folds, nan_folds, mean_auc, std_auc, params FROM summary"""

BEST_CANDIDATE_FROM_TRIALS_SQL = f"""WITH {_TRIALS},
ok AS (SELECT * FROM summary WHERE folds = 3 AND NOT isnan(mean_auc))
SELECT run_id, arg_max(candidate, (mean_auc, -candidate)) AS candidate, max(mean_auc) AS mean_auc,
       arg_max(params, (mean_auc, -candidate)) AS params,
       CAST(COUNT(*) AS INTEGER) AS candidates
FROM ok GROUP BY run_id"""

GRID_COVERAGE_PER_RUN_SQL = f"""WITH {_TRIALS},
cand_keys AS (
  SELECT c.parent_run_uuid AS run_uuid, list_sort(list_distinct(list(p.key))) AS keys
  FROM candidates c JOIN run_params p USING (run_uuid) GROUP BY c.parent_run_uuid
),
counts AS (
  SELECT parent_run_uuid AS run_uuid, CAST(COUNT(*) AS INTEGER) AS candidates
  FROM candidates GROUP BY parent_run_uuid
),
folds AS (
  SELECT run_id AS run_uuid, CAST(COUNT(*) AS INTEGER) AS fold_results,
         CAST(COUNT(*) FILTER (WHERE isnan(auc)) AS INTEGER) AS nan_folds
  FROM trials GROUP BY run_id
),
graded AS (
  SELECT n.run_uuid,
    CASE WHEN k.keys = ['elasticNetParam', 'maxIter', 'regParam'] THEN 'logistic_regression'
         WHEN k.keys = ['maxBins', 'maxDepth'] THEN 'decision_tree'
         WHEN k.keys = ['smoothing'] THEN 'naive_bayes'
         WHEN k.keys = ['maxBins', 'maxDepth', 'numTrees'] THEN 'random_forest'
         ELSE 'unknown' END AS grid,
    n.candidates, COALESCE(f.fold_results, 0) AS fold_results,
    COALESCE(f.nan_folds, 0) AS nan_folds
  FROM counts n LEFT JOIN cand_keys k USING (run_uuid) LEFT JOIN folds f USING (run_uuid)
)
SELECT run_uuid, grid,
       CAST(CASE grid WHEN 'logistic_regression' THEN 27 WHEN 'decision_tree' THEN 12
                      WHEN 'naive_bayes' THEN 7 WHEN 'random_forest' THEN 12 END AS INTEGER)
         AS grid_size,
       candidates, fold_results, nan_folds,
       COALESCE(candidates = grid_size AND fold_results = 3 * grid_size, false) AS complete
FROM graded"""

PARAM_NAME_NORMALIZATION_SQL = """WITH rows AS (
  SELECT DISTINCT run_uuid, key, value,
    CASE key WHEN 'Max Depth' THEN 'maxDepth' WHEN 'Max Bins' THEN 'maxBins'
             WHEN 'Num Trees' THEN 'numTrees' WHEN 'Smoothing' THEN 'smoothing'
             WHEN 'Algorithm' THEN 'algorithm' ELSE key END AS norm
  FROM run_params
)
SELECT run_uuid, norm AS key, arg_max(key, (key, value)) AS raw_key,
       arg_max(value, (key, value)) AS value,
       CASE WHEN regexp_matches(trim(arg_max(value, (key, value))),
                                '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')
            THEN CAST(trim(arg_max(value, (key, value))) AS DOUBLE) END AS number
FROM rows GROUP BY run_uuid, norm"""

CENSUS_INCREMENTAL_UPSERT_SQL = f"""WITH {_CURRENT}
SELECT person_id, batch_id, loaded_at, age, workclass, fnlwgt, education, education_num,
       marital_status, occupation, relationship, race, sex, capital_gain, capital_loss,
       hours_per_week, native_country, income
FROM current_census"""

CENSUS_MODEL_ROWS_SQL = f"""WITH {_MODEL}
SELECT * FROM model_rows"""

SPLIT_ASSIGNMENT_SQL = f"""WITH {_MODEL}
SELECT person_id, split, fold FROM model_split"""

SPLIT_COUNTS_SQL = f"""WITH {_MODEL}
SELECT split, -1 AS fold, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE label = 1.0) AS positives
FROM model_split GROUP BY split
UNION ALL
SELECT split, fold, COUNT(*), COUNT(*) FILTER (WHERE label = 1.0)
FROM model_split WHERE split = 'train' GROUP BY split, fold"""

CATEGORY_INDEX_SQL = f"""WITH {_MODEL}
SELECT feature, category, rows, idx AS index FROM category_index"""

FEATURE_ENCODING_TRAIN_APPLY_SQL = f"""WITH {_MODEL}
SELECT slot, feature, category FROM slot_layout"""

ONE_HOT_POSITIONS_SQL = f"""WITH {_MODEL},
all_categories AS (
  SELECT person_id, 'workclass' AS feature, workclass AS category FROM model_split
  UNION ALL SELECT person_id, 'education', education FROM model_split
  UNION ALL SELECT person_id, 'relationship', relationship FROM model_split
  UNION ALL SELECT person_id, 'race', race FROM model_split
  UNION ALL SELECT person_id, 'sex', sex FROM model_split
)
SELECT a.person_id, a.feature, a.category, c.idx AS index, s.slot
FROM all_categories a
LEFT JOIN category_index c USING (feature, category)
LEFT JOIN slot_layout s USING (feature, category)"""

LABEL_INDEX_SQL = f"""WITH {_MODEL},
texts AS (
  SELECT regexp_replace(upper(trim(c.income)), '\\.$', '') AS label_text, t.label
  FROM train t JOIN current_census c USING (person_id)
),
counts AS (SELECT label_text, COUNT(*) AS rows, max(label) AS label FROM texts GROUP BY ALL)
SELECT label_text, rows,
       CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, label_text) - 1 AS DOUBLE) AS frequency_index,
       label,
       CAST(ROW_NUMBER() OVER (ORDER BY rows DESC, label_text) - 1 AS DOUBLE) = label AS agrees
FROM counts"""

CENSUS_NUMERIC_PROFILE_SQL = f"""WITH {_MODEL},
long AS (
  SELECT label, 'age' AS feature, age AS value FROM train
  UNION ALL SELECT label, 'fnlwgt', fnlwgt FROM train
  UNION ALL SELECT label, 'education_num', education_num FROM train
  UNION ALL SELECT label, 'capital_gain', capital_gain FROM train
  UNION ALL SELECT label, 'capital_loss', capital_loss FROM train
  UNION ALL SELECT label, 'hours_per_week', hours_per_week FROM train
)
SELECT feature, label, COUNT(*) AS n, AVG(value) AS mean, STDDEV_SAMP(value) AS stddev,
       MIN(value) AS min, MAX(value) AS max
FROM long GROUP BY feature, label"""

LABEL_PREVALENCE_BY_CATEGORY_SQL = f"""WITH {_MODEL}
SELECT c.feature, c.category, c.rows,
       COUNT(*) FILTER (WHERE t.label = 1.0) AS positives,
       COUNT(*) FILTER (WHERE t.label = 1.0) / c.rows::DOUBLE AS positive_rate,
       c.idx AS rank
FROM category_index c JOIN train_categories t USING (feature, category)
GROUP BY c.feature, c.category, c.rows, c.idx"""

UNSEEN_CATEGORY_REPORT_SQL = f"""WITH {_MODEL},
test_categories AS (
  SELECT person_id, 'workclass' AS feature, workclass AS category FROM model_split
    WHERE split = 'test'
  UNION ALL SELECT person_id, 'education', education FROM model_split WHERE split = 'test'
  UNION ALL SELECT person_id, 'relationship', relationship FROM model_split WHERE split = 'test'
  UNION ALL SELECT person_id, 'race', race FROM model_split WHERE split = 'test'
  UNION ALL SELECT person_id, 'sex', sex FROM model_split WHERE split = 'test'
), unseen AS (
  SELECT feature, category, COUNT(*) AS test_rows
  FROM test_categories t
  WHERE NOT EXISTS (SELECT 1 FROM category_index c
                    WHERE c.feature = t.feature AND c.category = t.category)
  GROUP BY feature, category
)
SELECT feature, category, test_rows FROM unseen
UNION ALL
SELECT f.feature, NULL, CAST(COALESCE(SUM(u.test_rows), 0) AS BIGINT)
FROM (VALUES ('workclass'), ('education'), ('relationship'), ('race'), ('sex')) f(feature)
LEFT JOIN unseen u ON u.feature = f.feature GROUP BY f.feature"""

CENSUS_LATE_ARRIVALS_SQL = """WITH firsts AS (
  SELECT batch_id, min(loaded_at) AS first_load, max(loaded_at) AS last_load
  FROM census_records GROUP BY batch_id
)
SELECT r.batch_id, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE r.loaded_at > f.first_load + INTERVAL 7 DAY) AS late_rows,
       f.first_load, f.last_load,
       CAST(floor((epoch_us(f.last_load) - epoch_us(f.first_load)) / 86400000000.0) AS INTEGER)
         AS max_delay_days
FROM census_records r JOIN firsts f USING (batch_id)
GROUP BY r.batch_id, f.first_load, f.last_load"""

DUPLICATE_DELIVERY_REPORT_SQL = """SELECT 'census_records' AS table_name,
       (SELECT COUNT(*) FROM census_records) AS rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM census_records)) AS distinct_rows,
       (SELECT COUNT(DISTINCT person_id) FROM census_records) AS keys,
       (SELECT COUNT(*) FROM (SELECT person_id FROM (SELECT DISTINCT * FROM census_records)
                              GROUP BY person_id HAVING COUNT(*) > 1)) AS multi_version_keys
UNION ALL
SELECT 'scored_rows',
       (SELECT COUNT(*) FROM scored_rows),
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM scored_rows)),
       (SELECT COUNT(*) FROM (SELECT DISTINCT run_uuid, person_id FROM scored_rows)),
       (SELECT COUNT(*) FROM (SELECT run_uuid, person_id FROM (SELECT DISTINCT * FROM scored_rows)
                              GROUP BY run_uuid, person_id HAVING COUNT(*) > 1))"""

CENSUS_QUALITY_REPORT_SQL = """WITH text_long AS (
  SELECT 'workclass' AS column_name, workclass AS text FROM census_records
  UNION ALL SELECT 'education', education FROM census_records
  UNION ALL SELECT 'marital_status', marital_status FROM census_records
  UNION ALL SELECT 'occupation', occupation FROM census_records
  UNION ALL SELECT 'relationship', relationship FROM census_records
  UNION ALL SELECT 'race', race FROM census_records
  UNION ALL SELECT 'sex', sex FROM census_records
  UNION ALL SELECT 'native_country', native_country FROM census_records
  UNION ALL SELECT 'income', income FROM census_records
),
num_long AS (
  SELECT 'age' AS column_name, age AS num FROM census_records
  UNION ALL SELECT 'fnlwgt', fnlwgt FROM census_records
  UNION ALL SELECT 'education_num', education_num FROM census_records
  UNION ALL SELECT 'capital_gain', capital_gain FROM census_records
  UNION ALL SELECT 'capital_loss', capital_loss FROM census_records
  UNION ALL SELECT 'hours_per_week', hours_per_week FROM census_records
),
vals AS (SELECT column_name, text, COUNT(*) AS n FROM text_long GROUP BY ALL),
modes AS (
  SELECT column_name, upper(trim(text)) AS form, arg_min(text, (-n, text)) AS mode
  FROM vals WHERE text IS NOT NULL GROUP BY ALL
)
SELECT v.column_name, SUM(n)::BIGINT AS rows,
       COALESCE(SUM(n) FILTER (WHERE v.text IS NULL), 0)::BIGINT AS null_rows,
       COALESCE(SUM(n) FILTER (WHERE trim(v.text) = '?'), 0)::BIGINT AS unknown_rows,
       COALESCE(SUM(n) FILTER (WHERE v.text <> trim(v.text)), 0)::BIGINT AS padded_rows,
       COALESCE(SUM(n) FILTER (WHERE v.text IS NOT NULL AND v.text <> m.mode), 0)::BIGINT
         AS variant_rows,
       0::BIGINT AS negative_rows,
       COUNT(v.text)::BIGINT AS distinct_values
FROM vals v LEFT JOIN modes m ON m.column_name = v.column_name AND m.form = upper(trim(v.text))
GROUP BY v.column_name
UNION ALL
SELECT column_name, COUNT(*)::BIGINT, COUNT(*) FILTER (WHERE num IS NULL)::BIGINT, 0, 0, 0,
       COUNT(*) FILTER (WHERE num < 0)::BIGINT, COUNT(DISTINCT num)::BIGINT
FROM num_long GROUP BY column_name"""

_LINES = """
lines AS (
  SELECT file_id, line_no, regexp_replace(line, '\\r$', '') AS line FROM census_lines
)"""

CSV_SCAN_REFERENCE_OPTIONS_SQL = f"""WITH {_LINES},
nonblank AS (SELECT * FROM lines WHERE NOT regexp_matches(line, '^[\\x00-\\x20]*$')),
headers AS (SELECT file_id, min(line_no) AS header_no FROM nonblank GROUP BY file_id),
body AS (
  SELECT n.file_id, n.line_no, string_split(n.line, ',') AS f
  FROM nonblank n JOIN headers h USING (file_id) WHERE n.line_no <> h.header_no
)
SELECT file_id, line_no,
  TRY_CAST(trim(f[1]) AS DOUBLE) AS age, NULLIF(f[2], '') AS workclass,
  TRY_CAST(trim(f[3]) AS DOUBLE) AS fnlwgt, NULLIF(f[4], '') AS education,
  TRY_CAST(trim(f[5]) AS DOUBLE) AS education_num, NULLIF(f[6], '') AS marital_status,
  NULLIF(f[7], '') AS occupation, NULLIF(f[8], '') AS relationship, NULLIF(f[9], '') AS race,
  NULLIF(f[10], '') AS sex, TRY_CAST(trim(f[11]) AS DOUBLE) AS capital_gain,
  TRY_CAST(trim(f[12]) AS DOUBLE) AS capital_loss,
  TRY_CAST(trim(f[13]) AS DOUBLE) AS hours_per_week, NULLIF(f[14], '') AS native_country,
  NULLIF(f[15], '') AS income
FROM body"""

CENSUS_CSV_INGEST_SQL = f"""WITH {_LINES},
segmented AS (
  SELECT file_id, line_no, line, string_split(line, '"') AS segs FROM lines
  WHERE NOT regexp_matches(line, '^[\x00-\x20]*$')
    AND NOT (line_no = 1 AND line = 'age,workclass,fnlwgt,education,education_num,'
             || 'marital_status,occupation,relationship,race,sex,capital_gain,capital_loss,'
             || 'hours_per_week,native_country,income')
),
checked AS (
  -- A comma splits when an even number of quotes follows it; quotes are dropped.
  SELECT file_id, line_no, line,
         list_transform(
           string_split(array_to_string(list_transform(segs, lambda seg, i:
             CASE WHEN (len(segs) - i) % 2 = 0 THEN seg ELSE replace(seg, ',', chr(1)) END),
             ''), ','),
           lambda x: replace(x, chr(1), ',')) AS f
  FROM segmented
),
good AS (
  SELECT * FROM checked
  WHERE len(f) = 15
    AND list_bool_and(list_transform([f[1], f[3], f[5], f[11], f[12], f[13]],
          lambda x: trim(x) IN ('', '?') OR regexp_matches(trim(x),
                                                      '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$')))
)
SELECT file_id, line_no,
  TRY_CAST(NULLIF(NULLIF(trim(f[1]), '?'), '') AS DOUBLE) AS age,
  NULLIF(NULLIF(trim(f[2]), '?'), '') AS workclass,
  TRY_CAST(NULLIF(NULLIF(trim(f[3]), '?'), '') AS DOUBLE) AS fnlwgt,
  NULLIF(NULLIF(trim(f[4]), '?'), '') AS education,
  TRY_CAST(NULLIF(NULLIF(trim(f[5]), '?'), '') AS DOUBLE) AS education_num,
  NULLIF(NULLIF(trim(f[6]), '?'), '') AS marital_status,
  NULLIF(NULLIF(trim(f[7]), '?'), '') AS occupation,
  NULLIF(NULLIF(trim(f[8]), '?'), '') AS relationship,
  NULLIF(NULLIF(trim(f[9]), '?'), '') AS race,
  NULLIF(NULLIF(trim(f[10]), '?'), '') AS sex,
  TRY_CAST(NULLIF(NULLIF(trim(f[11]), '?'), '') AS DOUBLE) AS capital_gain,
  TRY_CAST(NULLIF(NULLIF(trim(f[12]), '?'), '') AS DOUBLE) AS capital_loss,
  TRY_CAST(NULLIF(NULLIF(trim(f[13]), '?'), '') AS DOUBLE) AS hours_per_week,
  NULLIF(NULLIF(trim(f[14]), '?'), '') AS native_country,
  NULLIF(NULLIF(trim(f[15]), '?'), '') AS income
FROM good"""

SELECT_USED_COLUMNS_SQL = f"""WITH csv AS ({CSV_SCAN_REFERENCE_OPTIONS_SQL})
SELECT income, age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week,
       workclass, education, relationship, race, sex FROM csv"""

REGISTER_CENSUS_TABLE_SQL = f"""WITH csv AS ({CSV_SCAN_REFERENCE_OPTIONS_SQL})
SELECT * EXCLUDE (file_id, line_no) FROM csv"""

# Naive Bayes (smoothing 1) in closed form over the encoded training rows:
# per class, one-hot slot sums are category counts and numeric slot sums
# are column sums.
_NAIVE_BAYES = _MODEL + """,
slot_count AS (SELECT COUNT(*) AS d FROM slot_layout),
class_rows AS (
  SELECT c.label, COUNT(t.person_id) AS n_c
  FROM (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) AS c(label) LEFT JOIN train t USING (label)
  GROUP BY c.label
),
numeric_long AS (
  SELECT label, 'age' AS feature, age AS value FROM train
  UNION ALL SELECT label, 'fnlwgt', fnlwgt FROM train
  UNION ALL SELECT label, 'education_num', education_num FROM train
  UNION ALL SELECT label, 'capital_gain', capital_gain FROM train
  UNION ALL SELECT label, 'capital_loss', capital_loss FROM train
  UNION ALL SELECT label, 'hours_per_week', hours_per_week FROM train
),
slot_sums AS (
  SELECT c.label, s.slot, s.feature, s.category,
         COALESCE(CASE WHEN s.category IS NULL
                       THEN (SELECT SUM(value) FROM numeric_long n
                             WHERE n.label = c.label AND n.feature = s.feature)
                       ELSE (SELECT COUNT(*) FROM train_categories t
                             WHERE t.label = c.label AND t.feature = s.feature
                               AND t.category = s.category) END, 0) AS total
  FROM slot_layout s, class_rows c
),
class_sums AS (SELECT label, SUM(total) AS all_total FROM slot_sums GROUP BY label),
log_probs AS (
  SELECT s.label, s.slot,
         CASE WHEN s.category IS NULL THEN s.feature ELSE s.feature || '=' || s.category END
           AS slot_name,
         ln(s.total + 1.0) - ln(c.all_total + 1.0 * (SELECT d FROM slot_count)) AS log_prob
  FROM slot_sums s JOIN class_sums c USING (label)
  UNION ALL
  SELECT label, -1, 'prior',
         ln(n_c + 1.0) - ln((SELECT COUNT(*) FROM train) + 2.0)
  FROM class_rows
)"""

FIT_NAIVE_BAYES_SQL = f"""WITH {_NAIVE_BAYES}
SELECT label, CAST(slot AS INTEGER) AS slot, slot_name, log_prob FROM log_probs"""

NAIVE_BAYES_TEST_SCORES_SQL = f"""WITH {_NAIVE_BAYES},
test AS (SELECT * FROM model_split WHERE split = 'test'),
test_categories AS (
  SELECT person_id, 'workclass' AS feature, workclass AS category FROM test
  UNION ALL SELECT person_id, 'education', education FROM test
  UNION ALL SELECT person_id, 'relationship', relationship FROM test
  UNION ALL SELECT person_id, 'race', race FROM test
  UNION ALL SELECT person_id, 'sex', sex FROM test
),
encodable AS (
  SELECT person_id FROM test_categories t
  LEFT JOIN category_index c USING (feature, category)
  GROUP BY person_id HAVING COUNT(c.idx) = 5
),
contributions AS (
  SELECT t.person_id, p.label, p.log_prob AS part
  FROM test_categories t JOIN slot_layout s USING (feature, category)
  JOIN log_probs p ON p.slot = s.slot
  UNION ALL
  SELECT n.person_id, p.label, p.log_prob * n.value
  FROM (SELECT person_id, 'age' AS feature, age AS value FROM test
        UNION ALL SELECT person_id, 'fnlwgt', fnlwgt FROM test
        UNION ALL SELECT person_id, 'education_num', education_num FROM test
        UNION ALL SELECT person_id, 'capital_gain', capital_gain FROM test
        UNION ALL SELECT person_id, 'capital_loss', capital_loss FROM test
        UNION ALL SELECT person_id, 'hours_per_week', hours_per_week FROM test) n
  JOIN slot_layout s ON s.feature = n.feature AND s.category IS NULL
  JOIN log_probs p ON p.slot = s.slot
  WHERE n.value <> 0
  UNION ALL
  SELECT e.person_id, p.label, p.log_prob FROM encodable e, log_probs p WHERE p.slot = -1
),
raws AS (
  SELECT c.person_id,
         SUM(part) FILTER (WHERE c.label = 0.0) AS raw_0,
         SUM(part) FILTER (WHERE c.label = 1.0) AS raw_1
  FROM contributions c JOIN encodable USING (person_id) GROUP BY c.person_id
)
SELECT r.person_id, t.label, r.raw_0, r.raw_1,
       CASE WHEN isnan(r.raw_0) OR isnan(r.raw_1) THEN 'NaN'::DOUBLE
            WHEN r.raw_0 - r.raw_1 > 700 THEN 0.0
            WHEN r.raw_0 - r.raw_1 < -700 THEN 1.0
            ELSE 1.0 / (1.0 + exp(r.raw_0 - r.raw_1)) END AS probability_1,
       CASE WHEN r.raw_1 > r.raw_0 THEN 1.0 ELSE 0.0 END AS prediction
FROM raws r JOIN test t USING (person_id)"""

_STORE = _LATEST_METRICS + """,
model_owners AS (
  SELECT DISTINCT t.artifact_uri FROM tracked_runs t
  WHERE EXISTS (SELECT 1 FROM stage_metadata s
                WHERE starts_with(s.path, t.artifact_uri || '/model/'))
)"""

RUNS_TABLE_FROM_STORE_SQL = f"""WITH {_STORE},
tag_maps AS (
  SELECT run_uuid, map_from_entries(list((key, value))) AS tags
  FROM (SELECT run_uuid, key, max(value) AS value FROM run_tags GROUP BY ALL) GROUP BY run_uuid
),
param_maps AS (
  SELECT run_uuid, map_from_entries(list((key, value))) AS params
  FROM (SELECT run_uuid, key, max(value) AS value FROM run_params GROUP BY ALL) GROUP BY run_uuid
),
metric_maps AS (
  SELECT run_uuid, map_from_entries(list((key, value))) AS metrics
  FROM latest_metrics GROUP BY run_uuid
)
SELECT t.run_uuid AS run_id, e.name AS experiment, g.algorithm, t.status, t.start_time,
       t.end_time,
       CASE WHEN t.artifact_uri IN (SELECT artifact_uri FROM model_owners)
            THEN t.artifact_uri || '/model' END AS model_path,
       tm.tags, pm.params, mm.metrics
FROM tracked_runs t
LEFT JOIN experiment_dirs e USING (experiment_id) LEFT JOIN algorithms g USING (run_uuid)
LEFT JOIN tag_maps tm USING (run_uuid) LEFT JOIN param_maps pm USING (run_uuid)
LEFT JOIN metric_maps mm USING (run_uuid)
WHERE t.parent_run_uuid IS NULL"""

_CATALOG = """
stage_files AS (
  SELECT regexp_extract(path, '^(.*?)/stages/', 1) AS model_path,
         regexp_extract(path, '([^/]+)/artifacts/model', 1) AS run_uuid,
         CASE WHEN json_valid(content) THEN content END AS parsed
  FROM stage_metadata
),
checked_files AS (
  SELECT model_path, run_uuid, COALESCE(json_type(parsed::JSON) = 'OBJECT', false) AS valid,
         CASE WHEN json_type(parsed::JSON) = 'OBJECT' THEN parsed::JSON END AS doc
  FROM stage_files
),
classifiers AS (
  SELECT model_path, doc FROM checked_files
  WHERE valid AND contains(doc ->> '$.class', '.classification.')
),
latest_classifier AS (
  SELECT model_path, arg_max(doc, (CAST(doc ->> '$.timestamp' AS BIGINT), doc ->> '$.class'))
         AS doc
  FROM classifiers GROUP BY model_path
),
catalog AS (
  SELECT f.model_path, max(NULLIF(f.run_uuid, '')) AS run_uuid,
         CAST(COUNT(*) AS INTEGER) AS stages,
         CAST(COUNT(*) FILTER (WHERE NOT f.valid) AS INTEGER) AS corrupt_stages,
         regexp_extract(any_value(c.doc ->> '$.class'), '([^.]+)$', 1) AS classifier_class,
         any_value(c.doc -> '$.paramMap') AS param_doc,
         make_timestamp(CAST(any_value(c.doc ->> '$.timestamp') AS BIGINT) * 1000) AS saved_at
  FROM checked_files f LEFT JOIN latest_classifier c USING (model_path)
  GROUP BY f.model_path
)"""

SAVED_MODEL_CATALOG_SQL = f"""WITH {_CATALOG}
SELECT model_path, run_uuid, stages, corrupt_stages,
       CASE WHEN classifier_class = '' THEN NULL ELSE classifier_class END AS classifier_class,
       CASE WHEN param_doc IS NOT NULL THEN map_from_entries(list_transform(json_keys(param_doc),
         lambda k: struct_pack(key := k, value :=
           CAST(param_doc -> ('$."' || k || '"') AS VARCHAR)))) END AS params,
       saved_at
FROM catalog"""

MODEL_LINEAGE_SQL = f"""WITH {_CATALOG}, {_LATEST_METRICS}
SELECT c.model_path, c.run_uuid, e.name AS experiment_name, t.status, t.lifecycle_stage,
       g.algorithm, l.auc, NULLIF(c.classifier_class, '') AS classifier_class,
       CASE WHEN g.algorithm IS NULL OR NULLIF(c.classifier_class, '') IS NULL THEN NULL
            ELSE COALESCE(CASE g.algorithm
                   WHEN 'Logistic Regression' THEN 'LogisticRegressionModel'
                   WHEN 'Decision Tree' THEN 'DecisionTreeClassificationModel'
                   WHEN 'Naive Bayes' THEN 'NaiveBayesModel'
                   WHEN 'Random Forest' THEN 'RandomForestClassificationModel' END
                 = c.classifier_class, false) END AS algorithm_matches
FROM catalog c LEFT JOIN tracked_runs t USING (run_uuid)
LEFT JOIN experiment_dirs e USING (experiment_id) LEFT JOIN algorithms g USING (run_uuid)
LEFT JOIN latest_auc l USING (run_uuid)"""


_SMOOTHINGS = ["0", "0.5", "1", "2", "5", "10", "20"]


def _fold_naive_bayes(f: int) -> str:
    """CTEs scoring fold ``f`` of the training rows with Naive Bayes fitted
    in closed form on the other folds, for every smoothing of the grid."""
    return _naive_bayes_fit_score(str(f), f"SELECT * FROM train WHERE fold <> {f}",
                                  f"SELECT * FROM train WHERE fold = {f}")


def _naive_bayes_fit_score(f: str, train_sql: str, valid_sql: str) -> str:
    """CTEs (suffix ``f``) fitting Naive Bayes in closed form on
    ``train_sql`` and scoring the encodable rows of ``valid_sql`` for every
    smoothing of ``grid``; ``auc<f>`` holds (lam, fold, auc).  Raw scores
    are rounded to 1e-6 so rows with equal feature vectors tie whatever
    order the sums were taken in."""
    return f"""
tr{f} AS ({train_sql}),
va{f} AS ({valid_sql}),
trc{f} AS (
  SELECT 'workclass' AS feature, workclass AS category, label FROM tr{f}
  UNION ALL SELECT 'education', education, label FROM tr{f}
  UNION ALL SELECT 'relationship', relationship, label FROM tr{f}
  UNION ALL SELECT 'race', race, label FROM tr{f}
  UNION ALL SELECT 'sex', sex, label FROM tr{f}
),
idx{f} AS (
  SELECT feature, category,
         ROW_NUMBER() OVER (PARTITION BY feature ORDER BY COUNT(*) DESC, category) - 1 AS idx,
         COUNT(*) OVER (PARTITION BY feature) AS n_cat
  FROM trc{f} GROUP BY feature, category
),
onehot{f} AS (SELECT feature, category FROM idx{f} WHERE idx < n_cat - 1),
slots{f} AS (
  SELECT feature, category FROM onehot{f}
  UNION ALL SELECT feature, NULL FROM (VALUES ('age'), ('fnlwgt'), ('education_num'),
    ('capital_gain'), ('capital_loss'), ('hours_per_week')) AS n(feature)
),
num{f} AS (
  SELECT label, 'age' AS feature, age AS value FROM tr{f}
  UNION ALL SELECT label, 'fnlwgt', fnlwgt FROM tr{f}
  UNION ALL SELECT label, 'education_num', education_num FROM tr{f}
  UNION ALL SELECT label, 'capital_gain', capital_gain FROM tr{f}
  UNION ALL SELECT label, 'capital_loss', capital_loss FROM tr{f}
  UNION ALL SELECT label, 'hours_per_week', hours_per_week FROM tr{f}
),
sums{f} AS (
  SELECT c.label, s.feature, s.category,
         COALESCE(CASE WHEN s.category IS NULL
                       THEN (SELECT SUM(value) FROM num{f} n
                             WHERE n.label = c.label AND n.feature = s.feature)
                       ELSE (SELECT COUNT(*) FROM trc{f} t WHERE t.label = c.label
                             AND t.feature = s.feature AND t.category = s.category) END, 0)
           AS total
  FROM slots{f} s, (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) AS c(label)
),
theta{f} AS (
  SELECT g.lam, s.label, s.feature, s.category,
         ln(s.total + g.lam)
           - ln(SUM(s.total) OVER (PARTITION BY g.lam, s.label)
                + g.lam * (SELECT COUNT(*) FROM slots{f})) AS log_prob
  FROM sums{f} s, grid g
),
prior{f} AS (
  SELECT g.lam, c.label,
         ln((SELECT COUNT(*) FROM tr{f} t WHERE t.label = c.label) + g.lam)
           - ln((SELECT COUNT(*) FROM tr{f}) + 2 * g.lam) AS log_prob
  FROM grid g, (VALUES (0.0::DOUBLE), (1.0::DOUBLE)) AS c(label)
),
vac{f} AS (
  SELECT person_id, 'workclass' AS feature, workclass AS category FROM va{f}
  UNION ALL SELECT person_id, 'education', education FROM va{f}
  UNION ALL SELECT person_id, 'relationship', relationship FROM va{f}
  UNION ALL SELECT person_id, 'race', race FROM va{f}
  UNION ALL SELECT person_id, 'sex', sex FROM va{f}
),
enc{f} AS (
  SELECT v.person_id FROM vac{f} v LEFT JOIN idx{f} i USING (feature, category)
  GROUP BY v.person_id HAVING COUNT(i.idx) = 5
),
parts{f} AS (
  SELECT v.person_id, t.lam, t.label, t.log_prob AS part
  FROM vac{f} v JOIN theta{f} t ON t.feature = v.feature AND t.category = v.category
  UNION ALL
  SELECT n.person_id, t.lam, t.label, t.log_prob * n.value
  FROM (SELECT person_id, 'age' AS feature, age AS value FROM va{f}
        UNION ALL SELECT person_id, 'fnlwgt', fnlwgt FROM va{f}
        UNION ALL SELECT person_id, 'education_num', education_num FROM va{f}
        UNION ALL SELECT person_id, 'capital_gain', capital_gain FROM va{f}
        UNION ALL SELECT person_id, 'capital_loss', capital_loss FROM va{f}
        UNION ALL SELECT person_id, 'hours_per_week', hours_per_week FROM va{f}) n
  JOIN theta{f} t ON t.feature = n.feature AND t.category IS NULL
  WHERE n.value <> 0
  UNION ALL
  SELECT e.person_id, p.lam, p.label, p.log_prob FROM enc{f} e, prior{f} p
),
raw{f} AS (
  SELECT p.person_id, p.lam, round(SUM(part) FILTER (WHERE p.label = 1.0), 6) AS score
  FROM parts{f} p JOIN enc{f} USING (person_id) GROUP BY p.person_id, p.lam
),
scored{f} AS (
  SELECT r.lam, r.score, v.label FROM raw{f} r JOIN va{f} v USING (person_id)
  WHERE isfinite(r.score)
),
ranks{f} AS (
  SELECT lam, label,
         RANK() OVER (PARTITION BY lam ORDER BY score)
           + (COUNT(*) OVER (PARTITION BY lam, score) - 1) / 2.0 AS mid_rank
  FROM scored{f}
),
auc{f} AS (
  SELECT lam, '{f}' AS fold,
         CASE WHEN COUNT(*) FILTER (WHERE label = 1.0) = 0
                OR COUNT(*) FILTER (WHERE label = 0.0) = 0 THEN NULL
              ELSE (SUM(mid_rank) FILTER (WHERE label = 1.0)
                    - COUNT(*) FILTER (WHERE label = 1.0)
                      * (COUNT(*) FILTER (WHERE label = 1.0) + 1) / 2.0)
                   / (COUNT(*) FILTER (WHERE label = 1.0)::DOUBLE
                      * COUNT(*) FILTER (WHERE label = 0.0)) END AS auc
  FROM ranks{f} GROUP BY lam
)"""


GRID_SEARCH_CV_NAIVE_BAYES_SQL = (
    "WITH " + _MODEL + ",\ngrid AS (SELECT * FROM (VALUES "
    + ", ".join(f"({i}, '{v}', {v}::DOUBLE)" for i, v in enumerate(_SMOOTHINGS))
    + ") AS g(candidate, text, lam)),"
    + ",".join(_fold_naive_bayes(f) for f in range(3)) + """
SELECT CAST(g.candidate AS INTEGER) AS candidate, CAST(f.fold AS INTEGER) AS fold,
       MAP {'smoothing': g.text} AS params, a.auc
FROM grid g CROSS JOIN (VALUES (0), (1), (2)) AS f(fold)
LEFT JOIN (SELECT * FROM auc0 UNION ALL SELECT * FROM auc1 UNION ALL SELECT * FROM auc2) a
  ON a.lam = g.lam AND a.fold = CAST(f.fold AS VARCHAR)""")

# The Naive Bayes income experiment without its generated run id: the grid
# winner (best mean fold AUC, first on ties, a null fold cannot win) is
# refitted on all training rows and scored on the encodable test rows.
INCOME_EXPERIMENT_NAIVE_BAYES_SQL = (
    "WITH " + _MODEL + ",\ngrid AS (SELECT * FROM (VALUES "
    + ", ".join(f"({i}, '{v}', {v}::DOUBLE)" for i, v in enumerate(_SMOOTHINGS))
    + ") AS g(candidate, text, lam)),"
    + ",".join(_fold_naive_bayes(f) for f in range(3)) + ","
    + _naive_bayes_fit_score("t", "SELECT * FROM train",
                             "SELECT * FROM model_split WHERE split = 'test'") + """,
folds AS (SELECT * FROM auc0 UNION ALL SELECT * FROM auc1 UNION ALL SELECT * FROM auc2),
means AS (
  SELECT g.candidate, g.text, g.lam, AVG(a.auc) AS mean_auc, COUNT(a.auc) AS n
  FROM grid g LEFT JOIN folds a ON a.lam = g.lam GROUP BY g.candidate, g.text, g.lam
),
winner AS (
  SELECT arg_max(candidate, (mean_auc, -candidate)) AS candidate
  FROM means WHERE n = 3 AND NOT isnan(mean_auc)
)
SELECT 'Naive Bayes' AS algorithm, (SELECT COUNT(*) FROM train) AS n_train,
       (SELECT COUNT(*) FROM enct) AS n_test, MAP {'smoothing': m.text} AS best_params,
       m.mean_auc AS cv_auc, a.auc
FROM winner w JOIN means m USING (candidate) JOIN auct a ON a.lam = m.lam""")

REFERENCE_SQL = {
    "extract_scores": EXTRACT_SCORES_SQL,
    "finite_score_filter": FINITE_SCORE_FILTER_SQL,
    "auc_per_run": AUC_PER_RUN_SQL,
    "daily_auc_per_run": DAILY_AUC_PER_RUN_SQL,
    "auc_with_nonfinite_scores": AUC_WITH_NONFINITE_SCORES_SQL,
    "auc_raw_vs_probability": AUC_RAW_VS_PROBABILITY_SQL,
    "roc_curve_per_run": ROC_CURVE_PER_RUN_SQL,
    "roc_curve_drop_intermediate": ROC_CURVE_DROP_INTERMEDIATE_SQL,
    "confusion_matrix_per_run": CONFUSION_MATRIX_PER_RUN_SQL,
    "calibration_by_decile": CALIBRATION_BY_DECILE_SQL,
    "auc_by_segment": AUC_BY_SEGMENT_SQL,
    "latest_metric_per_run": LATEST_METRIC_PER_RUN_SQL,
    "auc_audit_logged_vs_scored": AUC_AUDIT_LOGGED_VS_SCORED_SQL,
    "compare_runs": COMPARE_RUNS_SQL,
    "compare_runs_by_tag": COMPARE_RUNS_BY_TAG_SQL,
    "experiment_status_summary": EXPERIMENT_STATUS_SUMMARY_SQL,
    "failed_run_audit": FAILED_RUN_AUDIT_SQL,
    "cv_trials_from_store": CV_TRIALS_FROM_STORE_SQL,
    "cv_candidate_summary": CV_CANDIDATE_SUMMARY_SQL,
    "best_candidate_from_trials": BEST_CANDIDATE_FROM_TRIALS_SQL,
    "grid_coverage_per_run": GRID_COVERAGE_PER_RUN_SQL,
    "param_name_normalization": PARAM_NAME_NORMALIZATION_SQL,
    "census_incremental_upsert": CENSUS_INCREMENTAL_UPSERT_SQL,
    "streaming_census_upsert": CENSUS_INCREMENTAL_UPSERT_SQL,
    "census_model_rows": CENSUS_MODEL_ROWS_SQL,
    "split_assignment": SPLIT_ASSIGNMENT_SQL,
    "split_counts": SPLIT_COUNTS_SQL,
    "category_index": CATEGORY_INDEX_SQL,
    "feature_encoding_train_apply": FEATURE_ENCODING_TRAIN_APPLY_SQL,
    "one_hot_positions": ONE_HOT_POSITIONS_SQL,
    "label_index": LABEL_INDEX_SQL,
    "census_numeric_profile": CENSUS_NUMERIC_PROFILE_SQL,
    "label_prevalence_by_category": LABEL_PREVALENCE_BY_CATEGORY_SQL,
    "unseen_category_report": UNSEEN_CATEGORY_REPORT_SQL,
    "census_late_arrivals": CENSUS_LATE_ARRIVALS_SQL,
    "duplicate_delivery_report": DUPLICATE_DELIVERY_REPORT_SQL,
    "census_quality_report": CENSUS_QUALITY_REPORT_SQL,
    "csv_scan_reference_options": CSV_SCAN_REFERENCE_OPTIONS_SQL,
    "census_csv_ingest": CENSUS_CSV_INGEST_SQL,
    "select_used_columns": SELECT_USED_COLUMNS_SQL,
    "register_census_table": REGISTER_CENSUS_TABLE_SQL,
    "streaming_daily_auc": DAILY_AUC_PER_RUN_SQL,
    "streaming_leaderboard": COMPARE_RUNS_SQL,
    "fit_naive_bayes": FIT_NAIVE_BAYES_SQL,
    "naive_bayes_test_scores": NAIVE_BAYES_TEST_SCORES_SQL,
    "runs_table_from_store": RUNS_TABLE_FROM_STORE_SQL,
    "saved_model_catalog": SAVED_MODEL_CATALOG_SQL,
    "model_lineage": MODEL_LINEAGE_SQL,
}
