SELECT line_no, release_id, "cveID", rule FROM (
  SELECT line_no, release_id, "cveID", 'cve_id' AS rule FROM bronze WHERE NOT coalesce(regexp_full_match("cveID", 'CVE-[0-9]{4}-[0-9]{4,}'), false)
  UNION ALL SELECT line_no, release_id, "cveID", 'date_added' FROM bronze
    WHERE NOT coalesce(regexp_full_match("dateAdded", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime("dateAdded", '%Y-%m-%d') IS NOT NULL, false)
  UNION ALL SELECT line_no, release_id, "cveID", 'due_date' FROM bronze
    WHERE "dueDate" IS NOT NULL AND NOT coalesce(regexp_full_match("dueDate", '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime("dueDate", '%Y-%m-%d') IS NOT NULL, false)
  UNION ALL SELECT line_no, release_id, "cveID", 'ransomware' FROM bronze
    WHERE NOT coalesce("knownRansomwareCampaignUse" IN ('Known', 'Unknown'), false)
  UNION ALL SELECT line_no, release_id, "cveID", 'vendor' FROM bronze WHERE "vendorProject" IS NULL)
