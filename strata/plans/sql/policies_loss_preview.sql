-- The 20 policies with the highest loss ratio, ties by policy id.
SELECT CAST(rank AS INTEGER) AS rank, policy_id, claim_count, total_claimed, loss_ratio FROM (
  SELECT row_number() OVER (ORDER BY loss_ratio DESC, policy_id ASC) AS rank, *
  FROM {{dim_policies}} AS d) AS r
WHERE rank <= 20
