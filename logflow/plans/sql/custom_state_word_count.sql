SELECT batch_start, word, sum(n) OVER (PARTITION BY word ORDER BY batch_start)::BIGINT AS total
FROM (SELECT make_timestamp(epoch_us(arrived_at) - epoch_us(arrived_at) % 10000000) AS batch_start,
        word, count(*) AS n
      FROM socket_tokens GROUP BY 1, 2)
