-- population_growth_correlation: rows as computed from the typed tables (typed_tables.sql precedes this text).
SELECT * FROM (
  SELECT 'totaal_verkeersterrein_growth' AS variable, 'main' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, bevolking_1_januari_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(spoorterrein_growth, bevolking_1_januari_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, bevolking_1_januari_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(vliegveld_growth, bevolking_1_januari_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS variable, 'main' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, bevolking_1_januari_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(woonterrein_growth, bevolking_1_januari_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, bevolking_1_januari_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, bevolking_1_januari_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, bevolking_1_januari_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(bedrijventerrein_growth, bevolking_1_januari_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS variable, 'main' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, bevolking_1_januari_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(stortplaats_growth, bevolking_1_januari_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, bevolking_1_januari_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(begraafplaats_growth, bevolking_1_januari_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, bevolking_1_januari_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(bouwterrein_growth, bevolking_1_januari_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, bevolking_1_januari_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS variable, 'main' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, bevolking_1_januari_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, bevolking_1_januari_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(sportterrein_growth, bevolking_1_januari_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(volkstuin_growth, bevolking_1_januari_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, bevolking_1_januari_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, bevolking_1_januari_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS variable, 'main' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, bevolking_1_januari_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, bevolking_1_januari_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, bevolking_1_januari_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS variable, 'main' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, bevolking_1_januari_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bos_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(bos_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(bos_growth, bevolking_1_januari_growth) / (stddev_pop(bos_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_droog_natuurlijk_terrein_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(open_droog_natuurlijk_terrein_growth, bevolking_1_januari_growth) / (stddev_pop(open_droog_natuurlijk_terrein_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_nat_natuurlijk_terrein_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(open_nat_natuurlijk_terrein_growth, bevolking_1_januari_growth) / (stddev_pop(open_nat_natuurlijk_terrein_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_binnenwater_growth' AS variable, 'main' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_binnenwater_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(totaal_binnenwater_growth, bevolking_1_januari_growth) / (stddev_pop(totaal_binnenwater_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'ijsselmeer_markermeer_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(ijsselmeer_markermeer_growth, bevolking_1_januari_growth) / (stddev_pop(ijsselmeer_markermeer_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'afgesloten_zeearm_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(afgesloten_zeearm_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(afgesloten_zeearm_growth, bevolking_1_januari_growth) / (stddev_pop(afgesloten_zeearm_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'rijn_en_maas_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(rijn_en_maas_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(rijn_en_maas_growth, bevolking_1_januari_growth) / (stddev_pop(rijn_en_maas_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'randmeer_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(randmeer_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(randmeer_growth, bevolking_1_januari_growth) / (stddev_pop(randmeer_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spaarbekken_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(spaarbekken_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(spaarbekken_growth, bevolking_1_januari_growth) / (stddev_pop(spaarbekken_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'recreatief_binnenwater_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(recreatief_binnenwater_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(recreatief_binnenwater_growth, bevolking_1_januari_growth) / (stddev_pop(recreatief_binnenwater_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'binnenwater_voor_delfstofwinning_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(binnenwater_voor_delfstofwinning_growth, bevolking_1_januari_growth) / (stddev_pop(binnenwater_voor_delfstofwinning_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vloei_en_of_slibveld_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(vloei_en_of_slibveld_growth, bevolking_1_januari_growth) / (stddev_pop(vloei_en_of_slibveld_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_binnenwater_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(overig_binnenwater_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(overig_binnenwater_growth, bevolking_1_januari_growth) / (stddev_pop(overig_binnenwater_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_buitenwater_growth' AS variable, 'main' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_buitenwater_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(totaal_buitenwater_growth, bevolking_1_januari_growth) / (stddev_pop(totaal_buitenwater_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'waddenzee_eems_dollard_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(waddenzee_eems_dollard_growth, bevolking_1_januari_growth) / (stddev_pop(waddenzee_eems_dollard_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'oosterschelde_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(oosterschelde_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(oosterschelde_growth, bevolking_1_januari_growth) / (stddev_pop(oosterschelde_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'westerschelde_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(westerschelde_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(westerschelde_growth, bevolking_1_januari_growth) / (stddev_pop(westerschelde_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'noordzee_growth' AS variable, 'sub' AS level, CASE WHEN count(*) >= 2 AND stddev_pop(noordzee_growth) > 0 AND stddev_pop(bevolking_1_januari_growth) > 0 THEN covar_pop(noordzee_growth, bevolking_1_januari_growth) / (stddev_pop(noordzee_growth) * stddev_pop(bevolking_1_januari_growth)) END AS value FROM feature_table)
