WITH latest(model, limit_hours, most_recent) AS (
    SELECT 'fact_transfers', 24, max(effective_at) FROM fact_transfers
    UNION ALL SELECT 'fact_balance_changes', 24, max(effective_at) FROM fact_balance_changes
    UNION ALL SELECT 'fact_amulet_locks', 24, max(effective_at) FROM fact_amulet_locks
    UNION ALL SELECT 'fact_amulet_unlocks', 24, max(effective_at) FROM fact_amulet_unlocks
    UNION ALL SELECT 'fact_app_reward_coupons', 24, max(effective_at) FROM fact_app_reward_coupons
    UNION ALL SELECT 'fact_app_rewards', 24, max(effective_at) FROM fact_app_rewards
    UNION ALL SELECT 'fact_round_opens', 24, max(effective_at) FROM fact_round_opens
    UNION ALL SELECT 'fact_round_closes', 24, max(effective_at) FROM fact_round_closes
    UNION ALL SELECT 'ez_token_transfers', 24, max(effective_at) FROM ez_token_transfers
    UNION ALL SELECT 'ez_cex_flows', 24, max(effective_at) FROM ez_cex_flows
    UNION ALL SELECT 'fact_validator_activity', 24, max(effective_at) FROM fact_validator_activity
    UNION ALL SELECT 'fact_validator_rewards', 24, max(effective_at) FROM fact_validator_rewards
    UNION ALL SELECT 'fact_validator_onboarding_events', 48, max(effective_at)
        FROM fact_validator_onboarding_events
    UNION ALL SELECT 'fact_vote_requests', 48, max(effective_at) FROM fact_vote_requests
    UNION ALL SELECT 'fact_votes', 48, max(effective_at) FROM fact_votes
    UNION ALL SELECT 'fact_vote_results', 48, max(effective_at) FROM fact_vote_results
    UNION ALL SELECT 'address_labels', 72, max(modified_timestamp)
        FROM address_labels WHERE blockchain = 'quorvane'
    UNION ALL SELECT 'native_prices', 72, max(modified_timestamp)
        FROM native_prices WHERE blockchain = 'quorvane'
    UNION ALL SELECT 'native_assets', 72, max(modified_timestamp)
        FROM native_assets WHERE blockchain = 'quorvane'
)
SELECT *,
    (most_recent >= TIMESTAMP '2025-11-01 23:00:00' - to_hours(limit_hours)) IS TRUE AS is_fresh
FROM latest
