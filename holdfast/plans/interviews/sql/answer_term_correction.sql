SELECT attempt_id, interview_id, corrected FROM corrected_attempts
