SELECT line_no, release_id, "cveID", "vendorProject", product, "vulnerabilityName", "dateAdded", "shortDescription", "requiredAction", "dueDate", "knownRansomwareCampaignUse", notes, cwes FROM bronze
