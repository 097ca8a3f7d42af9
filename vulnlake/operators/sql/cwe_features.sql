SELECT line_no, cve_id, cwe_list, primary_cwe, cwe_count FROM feat
