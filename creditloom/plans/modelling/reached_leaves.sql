-- The leaf that each borrower or reading reaches in each tree, walking down from the root.
-- uses: scaled_signals, tree_nodes, model_inputs
WITH RECURSIVE walk AS (
    SELECT borrower_id, update_id, tree_id, 0 AS node_no
    FROM scaled_signals JOIN model_trees USING (borrower_type)
    UNION ALL
    SELECT walk.borrower_id, walk.update_id, tree_id,
           if(coalesce(feature_value < threshold, null_goes_left), left_child, right_child)
    FROM walk
    JOIN tree_nodes USING (tree_id, node_no)
    JOIN model_inputs
      ON model_inputs.borrower_id = walk.borrower_id
     AND model_inputs.update_id IS NOT DISTINCT FROM walk.update_id
     AND model_inputs.feature = tree_nodes.feature
)
SELECT borrower_id, update_id, borrower_type, boosting_round, leaf_value
FROM walk JOIN tree_nodes USING (tree_id, node_no)
WHERE feature IS NULL
