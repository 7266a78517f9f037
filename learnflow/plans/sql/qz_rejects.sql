-- uses: checked_exercises
SELECT partition_id, msg_offset, reason, msg_value FROM checked_exercises WHERE reason IS NOT NULL
