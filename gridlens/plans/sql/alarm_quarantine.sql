-- Transformer alarm rows failing validation, with the rules they fail in rule order.
SELECT a.*, list_filter([
    CASE WHEN code IS NULL OR code NOT IN ('00110','00111','00112','00115','00116','00118','00130',
      '00131','00132','00133','00134','00135','00136','00137','00138','00139','0013A') THEN 'code' END,
    CASE WHEN severity IS NULL OR severity NOT IN ('1','2','3','4') THEN 'severity' END,
    CASE WHEN duration IS NULL OR duration < 0 THEN 'duration' END], lambda x: x IS NOT NULL) AS failed_rules
FROM alarms a
WHERE asset_kind = 'transformer'
  AND (code IS NULL OR code NOT IN ('00110','00111','00112','00115','00116','00118','00130',
      '00131','00132','00133','00134','00135','00136','00137','00138','00139','0013A')
    OR severity IS NULL OR severity NOT IN ('1','2','3','4') OR duration IS NULL OR duration < 0)
