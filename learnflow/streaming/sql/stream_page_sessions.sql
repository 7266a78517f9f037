-- uses: device_sessions
SELECT * EXCLUDE (converted) FROM device_sessions
