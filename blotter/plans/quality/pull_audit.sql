SELECT pull_id, max(outcome) AS outcome, count(*) - 1 AS pages_read,
    sum(n_records)::BIGINT AS records_read, sum(broken)::BIGINT AS broken_transfers
FROM {followed_pages} GROUP BY pull_id
