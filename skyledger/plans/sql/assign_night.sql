-- Observing night of each received row at both sites.
SELECT request_id, received_at,
  floor(epoch_us(received_at) / 1e6 / 86400 + 40587 + 0.3)::INTEGER AS night_apo,
  floor(epoch_us(received_at) / 1e6 / 86400 + 40587 + 0.4)::INTEGER AS night_lco
FROM target_request
