SELECT * FROM crm_opportunities
