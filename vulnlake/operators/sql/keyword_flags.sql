SELECT line_no, cve_id, has_remote, has_execute, has_privilege, has_bypass, has_memory FROM rows_
