-- needs: spelling_uses
SELECT company_id, name, mentions FROM spelling_uses
