WITH opened AS (
    SELECT round_number, effective_at AS opened_at FROM fact_round_opens
), closed AS (
    SELECT round_number, effective_at AS closed_at, amulet_price_usd FROM fact_round_closes
), transferred AS (
    SELECT round_number, count(*) AS transfers,
        sum(list_sum([total_output_fees, sender_change_fee, holding_fees])) AS fees
    FROM fact_transfer_summary GROUP BY ALL
), issued AS (
    SELECT round_number, count(*) AS coupons, sum(coupon_amount) AS coupon_amount
    FROM fact_app_reward_coupons GROUP BY ALL
), rewarded AS (
    SELECT round_number, sum(reward_amount) AS amount, count(DISTINCT validator_party) AS parties
    FROM fact_validator_rewards GROUP BY ALL
)
SELECT round_number, opened_at, closed_at, amulet_price_usd,
    coalesce(transfers, 0) AS transfers,
    coalesce(fees, 0) AS fees,
    coalesce(coupons, 0) AS coupons,
    coalesce(coupon_amount, 0) AS coupon_amount,
    coalesce(amount, 0) AS validator_rewards,
    coalesce(parties, 0) AS rewarded_validators
FROM opened
FULL JOIN closed USING (round_number)
FULL JOIN transferred USING (round_number)
FULL JOIN issued USING (round_number)
FULL JOIN rewarded USING (round_number)
WHERE round_number IS NOT NULL
