-- One row per node of the stored trees.
SELECT tree_id, borrower_type, boosting_round,
       generate_subscripts(nodes, 1) - 1 AS node_no,
       unnest(nodes, recursive := true)
FROM model_trees
