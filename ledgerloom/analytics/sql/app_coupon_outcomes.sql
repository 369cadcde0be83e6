WITH coupon AS (
    SELECT app_provider, is_featured_app, coupon_amount AS amount,
        coupon_contract_id IN (SELECT contract_id FROM fact_app_rewards) AS is_expired,
        CASE is_featured_app
            WHEN true THEN issuance_per_featured_app_coupon
            WHEN false THEN issuance_per_unfeatured_app_coupon
        END::DOUBLE AS rate
    FROM fact_app_reward_coupons LEFT JOIN fact_round_opens USING (round_number)
)
SELECT app_provider, is_featured_app,
    count(*) AS coupons,
    coalesce(sum(amount), 0) AS coupon_amount,
    count(*) FILTER (is_expired) AS expired_coupons,
    coalesce(sum(amount) FILTER (is_expired), 0) AS expired_amount,
    count(*) - count(rate) AS unrated_coupons,
    coalesce(sum(amount * rate), 0) AS reward_value,
    coalesce(sum(amount * rate) FILTER (is_expired), 0) AS expired_value
FROM coupon
GROUP BY ALL
