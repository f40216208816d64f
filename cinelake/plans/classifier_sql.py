"""DuckDB SQL equivalents of the ``classifier`` queries that do not require a model."""

from cinelake.plans.shared_sql import parse_training_genres

_SCORED = "scored AS (SELECT DISTINCT * FROM eval_log WHERE label IS NOT NULL)"

PREPARE_TRAINING_EXAMPLES = f"""
SELECT id, coalesce(title, '') || ' ' || coalesce(summary, '') AS text,
    coalesce(({parse_training_genres("genres")})[1], 'Unknown') AS label
FROM title_sheet
"""

LABEL_INDEX = f"""
SELECT label, (row_number() OVER (ORDER BY label) - 1)::INT AS label_id, count(*) AS examples
FROM ({PREPARE_TRAINING_EXAMPLES}) GROUP BY label
"""

HOLDOUT_ACCURACY = f"""WITH {_SCORED}
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY accuracy DESC, epoch) = 1 AS is_best
FROM (SELECT run_id, epoch, count(*) AS examples, count(*) FILTER (predicted = label) AS correct,
          correct / examples AS accuracy
      FROM scored GROUP BY run_id, epoch)
"""

CLASSIFICATION_REPORT = f"""WITH {_SCORED},
tallies AS (
    SELECT run_id, epoch, label, support, correct, coalesce(chosen, 0) AS chosen
    FROM (SELECT run_id, epoch, label, count(*) AS support,
              count(*) FILTER (predicted = label) AS correct
          FROM scored GROUP BY ALL)
    LEFT JOIN (SELECT run_id, epoch, predicted AS label, count(*) AS chosen
               FROM scored GROUP BY ALL)
    USING (run_id, epoch, label)),
scores AS (
    SELECT run_id, epoch, kind, label, if(chosen = 0, 0, correct / chosen) AS p,
        correct / support AS r, if(p + r = 0, 0, 2 * p * r / (p + r)) AS f1, support
    FROM (SELECT *, 'class' AS kind FROM tallies
          UNION ALL
          SELECT run_id, epoch, '', sum(support), sum(correct), sum(chosen),
              if(sum(chosen) = sum(support), 'accuracy', 'micro')
          FROM tallies GROUP BY run_id, epoch))
SELECT run_id, epoch, kind, label, p AS precision, r AS recall, f1, support::BIGINT AS support
FROM scores
UNION ALL
SELECT run_id, epoch, 'macro', '', avg(p), avg(r), avg(f1), sum(support)::BIGINT
FROM scores WHERE kind = 'class' GROUP BY run_id, epoch
UNION ALL
SELECT run_id, epoch, 'weighted', '', weighted_avg(p, support), weighted_avg(r, support),
    weighted_avg(f1, support), sum(support)::BIGINT
FROM scores WHERE kind = 'class' GROUP BY run_id, epoch
"""

CONFUSION_MATRIX = f"""WITH {_SCORED}
SELECT run_id, label, predicted, epoch, count(*) AS examples,
    count(*) / sum(count(*)) OVER (PARTITION BY run_id, label) AS share
FROM (SELECT * FROM scored QUALIFY epoch = max(epoch) OVER (PARTITION BY run_id))
GROUP BY run_id, label, predicted, epoch
"""
