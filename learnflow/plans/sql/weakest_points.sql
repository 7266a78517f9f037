-- uses: mastery_backfill
SELECT userid,
    row_number() OVER (
        PARTITION BY userid ORDER BY round(mastery_rate, 9), courseid, pointid
    )::INTEGER AS place,
    courseid, pointid, qz_sum, mastery_rate
FROM mastery_backfill
QUALIFY place <= 3
