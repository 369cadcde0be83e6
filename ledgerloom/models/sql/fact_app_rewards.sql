SELECT event_id, update_id, migration_id, record_time, effective_at, event_index, choice,
    acting_parties,
    argument ->> 'closedRoundCid' AS closed_round_cid,
    TRY_CAST(result ->> 'amount' AS DECIMAL(38, 10)) AS reward_amount,
    MAP {'true': true, 'false': false}[result ->> 'featured'] AS is_featured_app,
    contract_id, template_id,
    md5(event_id) AS fact_app_reward_id
FROM parsed_events
WHERE choice = 'AppRewardCoupon_DsoExpire'
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY migration_id DESC) = 1
