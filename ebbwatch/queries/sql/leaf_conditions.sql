-- needs: tree_nodes, encode_features
-- Per series, leaf and input on the leaf's path: whether the series meets the input's splits,
-- and the share of the training weight that does. A tree that is a lone leaf has a null input.
WITH RECURSIVE edges AS (
    SELECT p.tree_no, p.node_no AS parent, c.node_no AS child, p.input_no, p.feature_name, p.threshold,
           c.node_no = p.yes_node AS goes_below, c.cover / p.cover AS share
    FROM tree_nodes p
    JOIN tree_nodes c ON c.tree_no = p.tree_no AND c.node_no IN (p.yes_node, p.no_node)
    WHERE p.input_no IS NOT NULL
), ancestors AS (
    SELECT tree_no, node_no AS leaf_no, leaf_value, node_no AS child FROM tree_nodes WHERE input_no IS NULL AND in_use
    UNION ALL
    SELECT tree_no, leaf_no, leaf_value, parent FROM ancestors JOIN edges USING (tree_no, child)
), splits AS (
    SELECT * FROM ancestors LEFT JOIN edges USING (tree_no, child) WHERE child > 0 OR leaf_no = 0
)
SELECT $series, tree_no, leaf_no, leaf_value, s.input_no, feature_name,
       coalesce(bool_and((input_value < threshold) = goes_below), true)::INT AS met,
       coalesce(product(share), 1) AS share
FROM splits s JOIN encode_features e ON e.input_no = coalesce(s.input_no, 0)
GROUP BY ALL
