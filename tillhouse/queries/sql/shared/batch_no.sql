(1 + (updated_at >= TIMESTAMP '2025-07-01')::INTEGER + (updated_at >= TIMESTAMP '2025-10-01')::INTEGER)
