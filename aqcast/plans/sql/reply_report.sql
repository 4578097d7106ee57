-- uses: reply_report_stream
SELECT * EXCLUDE (message_id) FROM reply_report_stream
