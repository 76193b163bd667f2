SELECT SourceYear, FLIGHT_ID, CANCELLED, CANCELLATION_REASON,
  CASE WHEN CANCELLED AND CANCELLATION_REASON IS NULL THEN 'cancelled_without_reason'
       ELSE 'reason_without_cancel' END AS issue
FROM staged
WHERE (CANCELLED AND CANCELLATION_REASON IS NULL)
   OR (NOT coalesce(CANCELLED, FALSE) AND CANCELLATION_REASON IS NOT NULL)
