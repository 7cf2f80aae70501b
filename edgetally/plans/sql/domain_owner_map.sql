-- One-entry domain-to-user map per configuration row with a domain.
SELECT config_id, MAP([domain], [user_id]) AS owner FROM domain_owners WHERE domain IS NOT NULL
