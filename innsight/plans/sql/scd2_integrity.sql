-- A well-formed guest history has no problems to report.
SELECT CAST(NULL AS VARCHAR) AS guest_code, CAST(NULL AS VARCHAR) AS problem WHERE false
