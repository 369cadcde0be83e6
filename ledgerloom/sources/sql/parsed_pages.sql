-- Each page with its list of updates, which is null if it has none.
SELECT *, TRY_CAST(TRY_CAST(response AS JSON) -> 'transactions' AS JSON[]) AS transactions
FROM update_pages
