-- yearly_feature_means: rows as computed from the typed tables (typed_tables.sql precedes this text).
, long AS (
  SELECT jaar, 'spoorterrein_growth' AS variable, spoorterrein_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'wegverkeersterrein_growth' AS variable, wegverkeersterrein_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'vliegveld_growth' AS variable, vliegveld_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'woonterrein_growth' AS variable, woonterrein_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'terrein_voor_detailhandel_en_horeca_growth' AS variable, terrein_voor_detailhandel_en_horeca_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'terrein_voor_openbare_voorzieningen_growth' AS variable, terrein_voor_openbare_voorzieningen_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'terrein_voor_sociaal_culturele_voorz_growth' AS variable, terrein_voor_sociaal_culturele_voorz_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'bedrijventerrein_growth' AS variable, bedrijventerrein_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'stortplaats_growth' AS variable, stortplaats_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'wrakkenopslagplaats_growth' AS variable, wrakkenopslagplaats_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'begraafplaats_growth' AS variable, begraafplaats_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'delfstofwinplaats_growth' AS variable, delfstofwinplaats_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'bouwterrein_growth' AS variable, bouwterrein_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'semi_verhard_overig_terrein_growth' AS variable, semi_verhard_overig_terrein_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'park_en_plantsoen_growth' AS variable, park_en_plantsoen_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'sportterrein_growth' AS variable, sportterrein_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'volkstuin_growth' AS variable, volkstuin_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'dagrecreatief_terrein_growth' AS variable, dagrecreatief_terrein_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'verblijfsrecreatief_terrein_growth' AS variable, verblijfsrecreatief_terrein_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'terrein_voor_glastuinbouw_growth' AS variable, terrein_voor_glastuinbouw_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'overig_agrarisch_terrein_growth' AS variable, overig_agrarisch_terrein_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'bos_growth' AS variable, bos_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'open_droog_natuurlijk_terrein_growth' AS variable, open_droog_natuurlijk_terrein_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'open_nat_natuurlijk_terrein_growth' AS variable, open_nat_natuurlijk_terrein_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'ijsselmeer_markermeer_growth' AS variable, ijsselmeer_markermeer_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'afgesloten_zeearm_growth' AS variable, afgesloten_zeearm_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'rijn_en_maas_growth' AS variable, rijn_en_maas_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'randmeer_growth' AS variable, randmeer_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'spaarbekken_growth' AS variable, spaarbekken_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'recreatief_binnenwater_growth' AS variable, recreatief_binnenwater_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'binnenwater_voor_delfstofwinning_growth' AS variable, binnenwater_voor_delfstofwinning_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'vloei_en_of_slibveld_growth' AS variable, vloei_en_of_slibveld_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'overig_binnenwater_growth' AS variable, overig_binnenwater_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'waddenzee_eems_dollard_growth' AS variable, waddenzee_eems_dollard_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'oosterschelde_growth' AS variable, oosterschelde_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'westerschelde_growth' AS variable, westerschelde_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
  UNION ALL SELECT jaar, 'noordzee_growth' AS variable, noordzee_growth AS value, bevolking_1_januari_growth AS target FROM feature_table
), selected AS (
  SELECT variable FROM (SELECT variable, CASE WHEN count(*) >= 2 AND stddev_pop(value) > 0 AND stddev_pop(target) > 0 THEN covar_pop(value, target) / (stddev_pop(value) * stddev_pop(target)) END AS r FROM long GROUP BY variable) WHERE r > 0.5
)
SELECT jaar, variable, avg(value) AS value FROM long WHERE variable IN (SELECT variable FROM selected) GROUP BY jaar, variable
UNION ALL
SELECT jaar, 'bevolking_1_januari_growth' AS variable, avg(bevolking_1_januari_growth) AS value FROM feature_table GROUP BY jaar
