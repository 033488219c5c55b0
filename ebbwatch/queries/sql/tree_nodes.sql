-- needs: model_inputs
-- A leaf leads to itself, so that four steps from the root always end on one.
SELECT tree_no, tree_no <= best_iteration AS in_use, node_no, input_no, feature_name, node.threshold,
       if(input_no IS NULL, node_no, node.yes_node) AS yes_node,
       if(input_no IS NULL, node_no, node.no_node) AS no_node, node.leaf_value, node.cover
FROM (SELECT *, unnest(nodes) AS node, generate_subscripts(nodes, 1) - 1 AS node_no FROM model_trees)
LEFT JOIN model_inputs i ON i.input_name = node.input_name
