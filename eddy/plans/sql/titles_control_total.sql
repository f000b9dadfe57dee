-- Each sale record with the sum of control values at or before its event time.
SELECT d.kafka_partition, d.kafka_offset, d.msg_value, d.broker_ts, d.ingest_ts,
       COALESCE((SELECT sum(c.ctrl_value) FROM control_values c WHERE c.ctrl_ts <= d.broker_ts), 0)::BIGINT AS ctrl_total
FROM title_messages d
