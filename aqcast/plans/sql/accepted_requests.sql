-- The distinct requests that pass the gate.
-- uses: request_gate
SELECT DISTINCT id_location, request_time FROM request_gate WHERE verdict = 'accepted'
