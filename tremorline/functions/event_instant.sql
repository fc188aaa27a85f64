CASE WHEN timestamp BETWEEN -62135596800000 AND 253402300799999 THEN epoch_ms(timestamp) END
