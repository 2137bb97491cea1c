-- Shapley values leaf by leaf, by listing the subsets of the features on the way to each leaf.
-- A set of such features is a bit mask; so is the set of those whose splits a borrower passes.
-- uses: tree_nodes, model_inputs
WITH RECURSIVE edges AS (
    SELECT tree_id, node_no AS parent_no, feature, threshold, null_goes_left, cover AS parent_cover,
           unnest([left_child, right_child]) AS node_no, unnest([true, false]) AS goes_left
    FROM tree_nodes
    WHERE feature IS NOT NULL
),
leaves AS (
    SELECT tree_id, node_no AS leaf_no, borrower_type, leaf_value, cover
    FROM tree_nodes
    WHERE feature IS NULL
),
paths AS (
    SELECT tree_id, leaf_no, leaf_no AS node_no FROM leaves
    UNION ALL
    SELECT tree_id, leaf_no, parent_no FROM paths JOIN edges USING (tree_id, node_no)
),
tests AS (
    SELECT tree_id, leaf_no, borrower_type, edges.feature,
           max(if(goes_left, '-inf'::DOUBLE, edges.threshold)) AS at_least,
           min(if(goes_left, edges.threshold, 'inf'::DOUBLE)) AS below,
           bool_and(goes_left = edges.null_goes_left) AS null_passes,
           product(cover / parent_cover) AS share,
           1 << (row_number() OVER (PARTITION BY tree_id, leaf_no ORDER BY edges.feature) - 1)
               AS bit,
           (count(*) OVER (PARTITION BY tree_id, leaf_no))::INTEGER AS width
    FROM paths JOIN edges USING (tree_id, node_no) JOIN tree_nodes USING (tree_id, node_no)
    GROUP BY tree_id, leaf_no, borrower_type, edges.feature
),
worths AS (
    SELECT tree_id, leaf_no, passed, known, bit_count(known)::INTEGER AS size,
           leaf_value * product(if(known & bit > 0, (passed & bit > 0)::DOUBLE, share)) AS worth
    FROM tests
    JOIN leaves USING (tree_id, leaf_no)
    JOIN range(16) AS outcomes (passed) ON passed < 1 << width
    JOIN range(16) AS subsets (known) ON known < 1 << width
    GROUP BY tree_id, leaf_no, passed, known, leaf_value
),
shares AS (
    SELECT tree_id, leaf_no, passed, feature,
           sum(worth * if(known & bit > 0, 1, -1)
               * factorial(size - (known & bit > 0)::INTEGER)
               * factorial(width - size - (known & bit = 0)::INTEGER)
               / factorial(width)) AS contribution
    FROM tests JOIN worths USING (tree_id, leaf_no)
    GROUP BY ALL
),
inputs AS (
    SELECT * FROM model_inputs WHERE update_id IS NULL
),
outcomes AS (
    SELECT borrower_id, tree_id, leaf_no,
           bit_or(if(
               coalesce(feature_value >= at_least AND feature_value < below, null_passes), bit, 0
           )) AS passed
    FROM inputs JOIN tests USING (borrower_type, feature)
    GROUP BY ALL
),
totals AS (
    SELECT borrower_id, feature, sum(contribution) AS contribution
    FROM outcomes JOIN shares USING (tree_id, leaf_no, passed)
    GROUP BY ALL
),
bases AS (
    SELECT borrower_type, sum(leaf_value * cover / nodes[1].cover) AS base_value
    FROM leaves JOIN model_trees USING (tree_id, borrower_type)
    GROUP BY borrower_type
)
SELECT borrower_id, borrower_type, feature, feature_value,
       coalesce(contribution, 0) AS contribution, base_value
FROM inputs JOIN bases USING (borrower_type) LEFT JOIN totals USING (borrower_id, feature)
