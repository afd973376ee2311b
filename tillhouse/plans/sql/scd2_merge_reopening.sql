-- uses: reopening_offers AS changing_offers, scd2_branch_merge
SELECT * FROM scd2_branch_merge
