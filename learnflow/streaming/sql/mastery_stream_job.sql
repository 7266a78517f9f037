-- The createtime of a new key is as stated here when its attempts come in one batch.
-- uses: mastery_detail_upsert, question_history_upsert
SELECT d.* EXCLUDE (createtime, updatetime), h.questionids, d.createtime
FROM mastery_detail_upsert d LEFT JOIN question_history_upsert h USING (userid, courseid, pointid)
