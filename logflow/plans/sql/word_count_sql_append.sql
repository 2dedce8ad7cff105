SELECT word, count(*)::INTEGER AS wordcount
FROM socket_tokens GROUP BY epoch_us(arrived_at) - epoch_us(arrived_at) % 10000000, word
