-- growth_correlation_matrix: rows as computed from the typed tables (typed_tables.sql precedes this text).
, pairs AS (
  SELECT 'bevolking_1_januari_growth' AS a, 'totale_oppervlakte_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(totale_oppervlakte_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, totale_oppervlakte_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(totale_oppervlakte_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'totaal_verkeersterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(totaal_verkeersterrein_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, totaal_verkeersterrein_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(totaal_verkeersterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'spoorterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(spoorterrein_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, spoorterrein_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(spoorterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'wegverkeersterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(wegverkeersterrein_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, wegverkeersterrein_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(wegverkeersterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'vliegveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(vliegveld_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, vliegveld_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(vliegveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'totaal_bebouwd_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, totaal_bebouwd_terrein_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(totaal_bebouwd_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'woonterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(woonterrein_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, woonterrein_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(woonterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'terrein_voor_detailhandel_en_horeca_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, terrein_voor_detailhandel_en_horeca_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(terrein_voor_detailhandel_en_horeca_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'terrein_voor_openbare_voorzieningen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, terrein_voor_openbare_voorzieningen_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(terrein_voor_openbare_voorzieningen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'terrein_voor_sociaal_culturele_voorz_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, terrein_voor_sociaal_culturele_voorz_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(terrein_voor_sociaal_culturele_voorz_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'bedrijventerrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(bedrijventerrein_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, bedrijventerrein_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(bedrijventerrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'totaal_semi_bebouwd_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, totaal_semi_bebouwd_terrein_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(totaal_semi_bebouwd_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'stortplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(stortplaats_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, stortplaats_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(stortplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'wrakkenopslagplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(wrakkenopslagplaats_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, wrakkenopslagplaats_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(wrakkenopslagplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'begraafplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(begraafplaats_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, begraafplaats_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(begraafplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'delfstofwinplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(delfstofwinplaats_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, delfstofwinplaats_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(delfstofwinplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'bouwterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(bouwterrein_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, bouwterrein_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(bouwterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'semi_verhard_overig_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, semi_verhard_overig_terrein_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(semi_verhard_overig_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, totaal_recreatieterrein_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, park_en_plantsoen_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, sportterrein_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, volkstuin_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, dagrecreatief_terrein_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, overig_agrarisch_terrein_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, bos_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, totaal_binnenwater_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, ijsselmeer_markermeer_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, afgesloten_zeearm_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, rijn_en_maas_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, randmeer_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, spaarbekken_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, recreatief_binnenwater_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, vloei_en_of_slibveld_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, overig_binnenwater_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, totaal_buitenwater_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, waddenzee_eems_dollard_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, oosterschelde_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, westerschelde_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bevolking_1_januari_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bevolking_1_januari_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(bevolking_1_januari_growth, noordzee_growth) / (stddev_pop(bevolking_1_januari_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'totaal_verkeersterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(totaal_verkeersterrein_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, totaal_verkeersterrein_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(totaal_verkeersterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'spoorterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(spoorterrein_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, spoorterrein_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(spoorterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'wegverkeersterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(wegverkeersterrein_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, wegverkeersterrein_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(wegverkeersterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'vliegveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(vliegveld_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, vliegveld_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(vliegveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'totaal_bebouwd_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, totaal_bebouwd_terrein_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(totaal_bebouwd_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'woonterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(woonterrein_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, woonterrein_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(woonterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'terrein_voor_detailhandel_en_horeca_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, terrein_voor_detailhandel_en_horeca_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(terrein_voor_detailhandel_en_horeca_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'terrein_voor_openbare_voorzieningen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, terrein_voor_openbare_voorzieningen_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(terrein_voor_openbare_voorzieningen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'terrein_voor_sociaal_culturele_voorz_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, terrein_voor_sociaal_culturele_voorz_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(terrein_voor_sociaal_culturele_voorz_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'bedrijventerrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(bedrijventerrein_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, bedrijventerrein_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(bedrijventerrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'totaal_semi_bebouwd_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, totaal_semi_bebouwd_terrein_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(totaal_semi_bebouwd_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'stortplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(stortplaats_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, stortplaats_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(stortplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'wrakkenopslagplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(wrakkenopslagplaats_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, wrakkenopslagplaats_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(wrakkenopslagplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'begraafplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(begraafplaats_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, begraafplaats_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(begraafplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'delfstofwinplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(delfstofwinplaats_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, delfstofwinplaats_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(delfstofwinplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'bouwterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(bouwterrein_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, bouwterrein_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(bouwterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'semi_verhard_overig_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, semi_verhard_overig_terrein_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(semi_verhard_overig_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, totaal_recreatieterrein_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, park_en_plantsoen_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, sportterrein_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, volkstuin_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, dagrecreatief_terrein_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, overig_agrarisch_terrein_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, bos_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, totaal_binnenwater_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, ijsselmeer_markermeer_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, afgesloten_zeearm_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, rijn_en_maas_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, randmeer_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, spaarbekken_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, recreatief_binnenwater_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, vloei_en_of_slibveld_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, overig_binnenwater_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, totaal_buitenwater_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, waddenzee_eems_dollard_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, oosterschelde_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, westerschelde_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totale_oppervlakte_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totale_oppervlakte_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(totale_oppervlakte_growth, noordzee_growth) / (stddev_pop(totale_oppervlakte_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'spoorterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(spoorterrein_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, spoorterrein_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(spoorterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'wegverkeersterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(wegverkeersterrein_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, wegverkeersterrein_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(wegverkeersterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'vliegveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(vliegveld_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, vliegveld_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(vliegveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'totaal_bebouwd_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, totaal_bebouwd_terrein_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(totaal_bebouwd_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'woonterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(woonterrein_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, woonterrein_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(woonterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'terrein_voor_detailhandel_en_horeca_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, terrein_voor_detailhandel_en_horeca_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(terrein_voor_detailhandel_en_horeca_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'terrein_voor_openbare_voorzieningen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, terrein_voor_openbare_voorzieningen_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(terrein_voor_openbare_voorzieningen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'terrein_voor_sociaal_culturele_voorz_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, terrein_voor_sociaal_culturele_voorz_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(terrein_voor_sociaal_culturele_voorz_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'bedrijventerrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(bedrijventerrein_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, bedrijventerrein_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(bedrijventerrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'totaal_semi_bebouwd_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, totaal_semi_bebouwd_terrein_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(totaal_semi_bebouwd_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'stortplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(stortplaats_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, stortplaats_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(stortplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'wrakkenopslagplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(wrakkenopslagplaats_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, wrakkenopslagplaats_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(wrakkenopslagplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'begraafplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(begraafplaats_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, begraafplaats_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(begraafplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'delfstofwinplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(delfstofwinplaats_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, delfstofwinplaats_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(delfstofwinplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'bouwterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(bouwterrein_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, bouwterrein_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(bouwterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'semi_verhard_overig_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, semi_verhard_overig_terrein_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(semi_verhard_overig_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, totaal_recreatieterrein_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, park_en_plantsoen_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, sportterrein_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, volkstuin_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, dagrecreatief_terrein_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, overig_agrarisch_terrein_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, bos_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, totaal_binnenwater_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, ijsselmeer_markermeer_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, afgesloten_zeearm_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, rijn_en_maas_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, randmeer_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, spaarbekken_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, recreatief_binnenwater_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, vloei_en_of_slibveld_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, overig_binnenwater_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, totaal_buitenwater_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, waddenzee_eems_dollard_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, oosterschelde_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, westerschelde_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_verkeersterrein_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_verkeersterrein_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(totaal_verkeersterrein_growth, noordzee_growth) / (stddev_pop(totaal_verkeersterrein_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'wegverkeersterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(wegverkeersterrein_growth) > 0 THEN covar_pop(spoorterrein_growth, wegverkeersterrein_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(wegverkeersterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'vliegveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(vliegveld_growth) > 0 THEN covar_pop(spoorterrein_growth, vliegveld_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(vliegveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'totaal_bebouwd_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 THEN covar_pop(spoorterrein_growth, totaal_bebouwd_terrein_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(totaal_bebouwd_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'woonterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(woonterrein_growth) > 0 THEN covar_pop(spoorterrein_growth, woonterrein_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(woonterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'terrein_voor_detailhandel_en_horeca_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 THEN covar_pop(spoorterrein_growth, terrein_voor_detailhandel_en_horeca_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(terrein_voor_detailhandel_en_horeca_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'terrein_voor_openbare_voorzieningen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 THEN covar_pop(spoorterrein_growth, terrein_voor_openbare_voorzieningen_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(terrein_voor_openbare_voorzieningen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'terrein_voor_sociaal_culturele_voorz_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 THEN covar_pop(spoorterrein_growth, terrein_voor_sociaal_culturele_voorz_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(terrein_voor_sociaal_culturele_voorz_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'bedrijventerrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(bedrijventerrein_growth) > 0 THEN covar_pop(spoorterrein_growth, bedrijventerrein_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(bedrijventerrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'totaal_semi_bebouwd_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 THEN covar_pop(spoorterrein_growth, totaal_semi_bebouwd_terrein_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(totaal_semi_bebouwd_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'stortplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(stortplaats_growth) > 0 THEN covar_pop(spoorterrein_growth, stortplaats_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(stortplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'wrakkenopslagplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(wrakkenopslagplaats_growth) > 0 THEN covar_pop(spoorterrein_growth, wrakkenopslagplaats_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(wrakkenopslagplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'begraafplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(begraafplaats_growth) > 0 THEN covar_pop(spoorterrein_growth, begraafplaats_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(begraafplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'delfstofwinplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(delfstofwinplaats_growth) > 0 THEN covar_pop(spoorterrein_growth, delfstofwinplaats_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(delfstofwinplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'bouwterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(bouwterrein_growth) > 0 THEN covar_pop(spoorterrein_growth, bouwterrein_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(bouwterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'semi_verhard_overig_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 THEN covar_pop(spoorterrein_growth, semi_verhard_overig_terrein_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(semi_verhard_overig_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(spoorterrein_growth, totaal_recreatieterrein_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(spoorterrein_growth, park_en_plantsoen_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(spoorterrein_growth, sportterrein_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(spoorterrein_growth, volkstuin_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(spoorterrein_growth, dagrecreatief_terrein_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(spoorterrein_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(spoorterrein_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(spoorterrein_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(spoorterrein_growth, overig_agrarisch_terrein_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(spoorterrein_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(spoorterrein_growth, bos_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(spoorterrein_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(spoorterrein_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(spoorterrein_growth, totaal_binnenwater_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(spoorterrein_growth, ijsselmeer_markermeer_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(spoorterrein_growth, afgesloten_zeearm_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(spoorterrein_growth, rijn_en_maas_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(spoorterrein_growth, randmeer_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(spoorterrein_growth, spaarbekken_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(spoorterrein_growth, recreatief_binnenwater_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(spoorterrein_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(spoorterrein_growth, vloei_en_of_slibveld_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(spoorterrein_growth, overig_binnenwater_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(spoorterrein_growth, totaal_buitenwater_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(spoorterrein_growth, waddenzee_eems_dollard_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(spoorterrein_growth, oosterschelde_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(spoorterrein_growth, westerschelde_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spoorterrein_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spoorterrein_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(spoorterrein_growth, noordzee_growth) / (stddev_pop(spoorterrein_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'vliegveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(vliegveld_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, vliegveld_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(vliegveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'totaal_bebouwd_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, totaal_bebouwd_terrein_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(totaal_bebouwd_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'woonterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(woonterrein_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, woonterrein_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(woonterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'terrein_voor_detailhandel_en_horeca_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, terrein_voor_detailhandel_en_horeca_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(terrein_voor_detailhandel_en_horeca_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'terrein_voor_openbare_voorzieningen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, terrein_voor_openbare_voorzieningen_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(terrein_voor_openbare_voorzieningen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'terrein_voor_sociaal_culturele_voorz_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, terrein_voor_sociaal_culturele_voorz_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(terrein_voor_sociaal_culturele_voorz_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'bedrijventerrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(bedrijventerrein_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, bedrijventerrein_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(bedrijventerrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'totaal_semi_bebouwd_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, totaal_semi_bebouwd_terrein_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(totaal_semi_bebouwd_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'stortplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(stortplaats_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, stortplaats_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(stortplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'wrakkenopslagplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(wrakkenopslagplaats_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, wrakkenopslagplaats_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(wrakkenopslagplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'begraafplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(begraafplaats_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, begraafplaats_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(begraafplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'delfstofwinplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(delfstofwinplaats_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, delfstofwinplaats_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(delfstofwinplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'bouwterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(bouwterrein_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, bouwterrein_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(bouwterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'semi_verhard_overig_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, semi_verhard_overig_terrein_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(semi_verhard_overig_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, totaal_recreatieterrein_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, park_en_plantsoen_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, sportterrein_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, volkstuin_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, dagrecreatief_terrein_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, overig_agrarisch_terrein_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, bos_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, totaal_binnenwater_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, ijsselmeer_markermeer_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, afgesloten_zeearm_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, rijn_en_maas_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, randmeer_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, spaarbekken_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, recreatief_binnenwater_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, vloei_en_of_slibveld_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, overig_binnenwater_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, totaal_buitenwater_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, waddenzee_eems_dollard_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, oosterschelde_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, westerschelde_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wegverkeersterrein_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wegverkeersterrein_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(wegverkeersterrein_growth, noordzee_growth) / (stddev_pop(wegverkeersterrein_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'totaal_bebouwd_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 THEN covar_pop(vliegveld_growth, totaal_bebouwd_terrein_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(totaal_bebouwd_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'woonterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(woonterrein_growth) > 0 THEN covar_pop(vliegveld_growth, woonterrein_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(woonterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'terrein_voor_detailhandel_en_horeca_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 THEN covar_pop(vliegveld_growth, terrein_voor_detailhandel_en_horeca_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(terrein_voor_detailhandel_en_horeca_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'terrein_voor_openbare_voorzieningen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 THEN covar_pop(vliegveld_growth, terrein_voor_openbare_voorzieningen_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(terrein_voor_openbare_voorzieningen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'terrein_voor_sociaal_culturele_voorz_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 THEN covar_pop(vliegveld_growth, terrein_voor_sociaal_culturele_voorz_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(terrein_voor_sociaal_culturele_voorz_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'bedrijventerrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(bedrijventerrein_growth) > 0 THEN covar_pop(vliegveld_growth, bedrijventerrein_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(bedrijventerrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'totaal_semi_bebouwd_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 THEN covar_pop(vliegveld_growth, totaal_semi_bebouwd_terrein_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(totaal_semi_bebouwd_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'stortplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(stortplaats_growth) > 0 THEN covar_pop(vliegveld_growth, stortplaats_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(stortplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'wrakkenopslagplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(wrakkenopslagplaats_growth) > 0 THEN covar_pop(vliegveld_growth, wrakkenopslagplaats_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(wrakkenopslagplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'begraafplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(begraafplaats_growth) > 0 THEN covar_pop(vliegveld_growth, begraafplaats_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(begraafplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'delfstofwinplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(delfstofwinplaats_growth) > 0 THEN covar_pop(vliegveld_growth, delfstofwinplaats_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(delfstofwinplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'bouwterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(bouwterrein_growth) > 0 THEN covar_pop(vliegveld_growth, bouwterrein_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(bouwterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'semi_verhard_overig_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 THEN covar_pop(vliegveld_growth, semi_verhard_overig_terrein_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(semi_verhard_overig_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(vliegveld_growth, totaal_recreatieterrein_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(vliegveld_growth, park_en_plantsoen_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(vliegveld_growth, sportterrein_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(vliegveld_growth, volkstuin_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(vliegveld_growth, dagrecreatief_terrein_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(vliegveld_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(vliegveld_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(vliegveld_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(vliegveld_growth, overig_agrarisch_terrein_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(vliegveld_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(vliegveld_growth, bos_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(vliegveld_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(vliegveld_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(vliegveld_growth, totaal_binnenwater_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(vliegveld_growth, ijsselmeer_markermeer_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(vliegveld_growth, afgesloten_zeearm_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(vliegveld_growth, rijn_en_maas_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(vliegveld_growth, randmeer_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(vliegveld_growth, spaarbekken_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(vliegveld_growth, recreatief_binnenwater_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(vliegveld_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(vliegveld_growth, vloei_en_of_slibveld_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(vliegveld_growth, overig_binnenwater_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(vliegveld_growth, totaal_buitenwater_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(vliegveld_growth, waddenzee_eems_dollard_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(vliegveld_growth, oosterschelde_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(vliegveld_growth, westerschelde_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vliegveld_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vliegveld_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(vliegveld_growth, noordzee_growth) / (stddev_pop(vliegveld_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'woonterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(woonterrein_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, woonterrein_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(woonterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'terrein_voor_detailhandel_en_horeca_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, terrein_voor_detailhandel_en_horeca_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(terrein_voor_detailhandel_en_horeca_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'terrein_voor_openbare_voorzieningen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, terrein_voor_openbare_voorzieningen_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(terrein_voor_openbare_voorzieningen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'terrein_voor_sociaal_culturele_voorz_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, terrein_voor_sociaal_culturele_voorz_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(terrein_voor_sociaal_culturele_voorz_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'bedrijventerrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(bedrijventerrein_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, bedrijventerrein_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(bedrijventerrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'totaal_semi_bebouwd_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, totaal_semi_bebouwd_terrein_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(totaal_semi_bebouwd_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'stortplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(stortplaats_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, stortplaats_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(stortplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'wrakkenopslagplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(wrakkenopslagplaats_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, wrakkenopslagplaats_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(wrakkenopslagplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'begraafplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(begraafplaats_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, begraafplaats_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(begraafplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'delfstofwinplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(delfstofwinplaats_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, delfstofwinplaats_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(delfstofwinplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'bouwterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(bouwterrein_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, bouwterrein_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(bouwterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'semi_verhard_overig_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, semi_verhard_overig_terrein_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(semi_verhard_overig_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, totaal_recreatieterrein_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, park_en_plantsoen_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, sportterrein_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, volkstuin_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, dagrecreatief_terrein_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, overig_agrarisch_terrein_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, bos_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, totaal_binnenwater_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, ijsselmeer_markermeer_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, afgesloten_zeearm_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, rijn_en_maas_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, randmeer_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, spaarbekken_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, recreatief_binnenwater_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, vloei_en_of_slibveld_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, overig_binnenwater_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, totaal_buitenwater_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, waddenzee_eems_dollard_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, oosterschelde_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, westerschelde_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bebouwd_terrein_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bebouwd_terrein_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(totaal_bebouwd_terrein_growth, noordzee_growth) / (stddev_pop(totaal_bebouwd_terrein_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'terrein_voor_detailhandel_en_horeca_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 THEN covar_pop(woonterrein_growth, terrein_voor_detailhandel_en_horeca_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(terrein_voor_detailhandel_en_horeca_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'terrein_voor_openbare_voorzieningen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 THEN covar_pop(woonterrein_growth, terrein_voor_openbare_voorzieningen_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(terrein_voor_openbare_voorzieningen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'terrein_voor_sociaal_culturele_voorz_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 THEN covar_pop(woonterrein_growth, terrein_voor_sociaal_culturele_voorz_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(terrein_voor_sociaal_culturele_voorz_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'bedrijventerrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(bedrijventerrein_growth) > 0 THEN covar_pop(woonterrein_growth, bedrijventerrein_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(bedrijventerrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'totaal_semi_bebouwd_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 THEN covar_pop(woonterrein_growth, totaal_semi_bebouwd_terrein_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(totaal_semi_bebouwd_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'stortplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(stortplaats_growth) > 0 THEN covar_pop(woonterrein_growth, stortplaats_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(stortplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'wrakkenopslagplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(wrakkenopslagplaats_growth) > 0 THEN covar_pop(woonterrein_growth, wrakkenopslagplaats_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(wrakkenopslagplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'begraafplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(begraafplaats_growth) > 0 THEN covar_pop(woonterrein_growth, begraafplaats_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(begraafplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'delfstofwinplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(delfstofwinplaats_growth) > 0 THEN covar_pop(woonterrein_growth, delfstofwinplaats_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(delfstofwinplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'bouwterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(bouwterrein_growth) > 0 THEN covar_pop(woonterrein_growth, bouwterrein_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(bouwterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'semi_verhard_overig_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 THEN covar_pop(woonterrein_growth, semi_verhard_overig_terrein_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(semi_verhard_overig_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(woonterrein_growth, totaal_recreatieterrein_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(woonterrein_growth, park_en_plantsoen_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(woonterrein_growth, sportterrein_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(woonterrein_growth, volkstuin_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(woonterrein_growth, dagrecreatief_terrein_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(woonterrein_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(woonterrein_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(woonterrein_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(woonterrein_growth, overig_agrarisch_terrein_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(woonterrein_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(woonterrein_growth, bos_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(woonterrein_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(woonterrein_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(woonterrein_growth, totaal_binnenwater_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(woonterrein_growth, ijsselmeer_markermeer_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(woonterrein_growth, afgesloten_zeearm_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(woonterrein_growth, rijn_en_maas_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(woonterrein_growth, randmeer_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(woonterrein_growth, spaarbekken_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(woonterrein_growth, recreatief_binnenwater_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(woonterrein_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(woonterrein_growth, vloei_en_of_slibveld_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(woonterrein_growth, overig_binnenwater_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(woonterrein_growth, totaal_buitenwater_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(woonterrein_growth, waddenzee_eems_dollard_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(woonterrein_growth, oosterschelde_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(woonterrein_growth, westerschelde_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'woonterrein_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(woonterrein_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(woonterrein_growth, noordzee_growth) / (stddev_pop(woonterrein_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'terrein_voor_openbare_voorzieningen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, terrein_voor_openbare_voorzieningen_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(terrein_voor_openbare_voorzieningen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'terrein_voor_sociaal_culturele_voorz_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, terrein_voor_sociaal_culturele_voorz_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(terrein_voor_sociaal_culturele_voorz_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'bedrijventerrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(bedrijventerrein_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, bedrijventerrein_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(bedrijventerrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'totaal_semi_bebouwd_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, totaal_semi_bebouwd_terrein_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(totaal_semi_bebouwd_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'stortplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(stortplaats_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, stortplaats_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(stortplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'wrakkenopslagplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(wrakkenopslagplaats_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, wrakkenopslagplaats_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(wrakkenopslagplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'begraafplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(begraafplaats_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, begraafplaats_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(begraafplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'delfstofwinplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(delfstofwinplaats_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, delfstofwinplaats_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(delfstofwinplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'bouwterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(bouwterrein_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, bouwterrein_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(bouwterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'semi_verhard_overig_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, semi_verhard_overig_terrein_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(semi_verhard_overig_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, totaal_recreatieterrein_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, park_en_plantsoen_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, sportterrein_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, volkstuin_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, dagrecreatief_terrein_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, overig_agrarisch_terrein_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, bos_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, totaal_binnenwater_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, ijsselmeer_markermeer_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, afgesloten_zeearm_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, rijn_en_maas_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, randmeer_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, spaarbekken_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, recreatief_binnenwater_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, vloei_en_of_slibveld_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, overig_binnenwater_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, totaal_buitenwater_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, waddenzee_eems_dollard_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, oosterschelde_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, westerschelde_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_detailhandel_en_horeca_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_detailhandel_en_horeca_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(terrein_voor_detailhandel_en_horeca_growth, noordzee_growth) / (stddev_pop(terrein_voor_detailhandel_en_horeca_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'terrein_voor_sociaal_culturele_voorz_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, terrein_voor_sociaal_culturele_voorz_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(terrein_voor_sociaal_culturele_voorz_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'bedrijventerrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(bedrijventerrein_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, bedrijventerrein_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(bedrijventerrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'totaal_semi_bebouwd_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, totaal_semi_bebouwd_terrein_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(totaal_semi_bebouwd_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'stortplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(stortplaats_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, stortplaats_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(stortplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'wrakkenopslagplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(wrakkenopslagplaats_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, wrakkenopslagplaats_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(wrakkenopslagplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'begraafplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(begraafplaats_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, begraafplaats_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(begraafplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'delfstofwinplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(delfstofwinplaats_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, delfstofwinplaats_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(delfstofwinplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'bouwterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(bouwterrein_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, bouwterrein_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(bouwterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'semi_verhard_overig_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, semi_verhard_overig_terrein_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(semi_verhard_overig_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, totaal_recreatieterrein_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, park_en_plantsoen_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, sportterrein_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, volkstuin_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, dagrecreatief_terrein_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, overig_agrarisch_terrein_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, bos_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, totaal_binnenwater_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, ijsselmeer_markermeer_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, afgesloten_zeearm_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, rijn_en_maas_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, randmeer_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, spaarbekken_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, recreatief_binnenwater_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, vloei_en_of_slibveld_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, overig_binnenwater_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, totaal_buitenwater_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, waddenzee_eems_dollard_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, oosterschelde_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, westerschelde_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_openbare_voorzieningen_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_openbare_voorzieningen_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(terrein_voor_openbare_voorzieningen_growth, noordzee_growth) / (stddev_pop(terrein_voor_openbare_voorzieningen_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'bedrijventerrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(bedrijventerrein_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, bedrijventerrein_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(bedrijventerrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'totaal_semi_bebouwd_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, totaal_semi_bebouwd_terrein_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(totaal_semi_bebouwd_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'stortplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(stortplaats_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, stortplaats_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(stortplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'wrakkenopslagplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(wrakkenopslagplaats_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, wrakkenopslagplaats_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(wrakkenopslagplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'begraafplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(begraafplaats_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, begraafplaats_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(begraafplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'delfstofwinplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(delfstofwinplaats_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, delfstofwinplaats_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(delfstofwinplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'bouwterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(bouwterrein_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, bouwterrein_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(bouwterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'semi_verhard_overig_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, semi_verhard_overig_terrein_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(semi_verhard_overig_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, totaal_recreatieterrein_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, park_en_plantsoen_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, sportterrein_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, volkstuin_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, dagrecreatief_terrein_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, overig_agrarisch_terrein_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, bos_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, totaal_binnenwater_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, ijsselmeer_markermeer_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, afgesloten_zeearm_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, rijn_en_maas_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, randmeer_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, spaarbekken_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, recreatief_binnenwater_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, vloei_en_of_slibveld_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, overig_binnenwater_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, totaal_buitenwater_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, waddenzee_eems_dollard_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, oosterschelde_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, westerschelde_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_sociaal_culturele_voorz_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(terrein_voor_sociaal_culturele_voorz_growth, noordzee_growth) / (stddev_pop(terrein_voor_sociaal_culturele_voorz_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'totaal_semi_bebouwd_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 THEN covar_pop(bedrijventerrein_growth, totaal_semi_bebouwd_terrein_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(totaal_semi_bebouwd_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'stortplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(stortplaats_growth) > 0 THEN covar_pop(bedrijventerrein_growth, stortplaats_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(stortplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'wrakkenopslagplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(wrakkenopslagplaats_growth) > 0 THEN covar_pop(bedrijventerrein_growth, wrakkenopslagplaats_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(wrakkenopslagplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'begraafplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(begraafplaats_growth) > 0 THEN covar_pop(bedrijventerrein_growth, begraafplaats_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(begraafplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'delfstofwinplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(delfstofwinplaats_growth) > 0 THEN covar_pop(bedrijventerrein_growth, delfstofwinplaats_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(delfstofwinplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'bouwterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(bouwterrein_growth) > 0 THEN covar_pop(bedrijventerrein_growth, bouwterrein_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(bouwterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'semi_verhard_overig_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 THEN covar_pop(bedrijventerrein_growth, semi_verhard_overig_terrein_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(semi_verhard_overig_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(bedrijventerrein_growth, totaal_recreatieterrein_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(bedrijventerrein_growth, park_en_plantsoen_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(bedrijventerrein_growth, sportterrein_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(bedrijventerrein_growth, volkstuin_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(bedrijventerrein_growth, dagrecreatief_terrein_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(bedrijventerrein_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(bedrijventerrein_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(bedrijventerrein_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(bedrijventerrein_growth, overig_agrarisch_terrein_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(bedrijventerrein_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(bedrijventerrein_growth, bos_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(bedrijventerrein_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(bedrijventerrein_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(bedrijventerrein_growth, totaal_binnenwater_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(bedrijventerrein_growth, ijsselmeer_markermeer_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(bedrijventerrein_growth, afgesloten_zeearm_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(bedrijventerrein_growth, rijn_en_maas_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(bedrijventerrein_growth, randmeer_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(bedrijventerrein_growth, spaarbekken_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(bedrijventerrein_growth, recreatief_binnenwater_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(bedrijventerrein_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(bedrijventerrein_growth, vloei_en_of_slibveld_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(bedrijventerrein_growth, overig_binnenwater_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(bedrijventerrein_growth, totaal_buitenwater_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(bedrijventerrein_growth, waddenzee_eems_dollard_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(bedrijventerrein_growth, oosterschelde_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(bedrijventerrein_growth, westerschelde_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bedrijventerrein_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bedrijventerrein_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(bedrijventerrein_growth, noordzee_growth) / (stddev_pop(bedrijventerrein_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'stortplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(stortplaats_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, stortplaats_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(stortplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'wrakkenopslagplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(wrakkenopslagplaats_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, wrakkenopslagplaats_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(wrakkenopslagplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'begraafplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(begraafplaats_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, begraafplaats_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(begraafplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'delfstofwinplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(delfstofwinplaats_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, delfstofwinplaats_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(delfstofwinplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'bouwterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(bouwterrein_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, bouwterrein_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(bouwterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'semi_verhard_overig_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, semi_verhard_overig_terrein_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(semi_verhard_overig_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, totaal_recreatieterrein_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, park_en_plantsoen_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, sportterrein_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, volkstuin_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, dagrecreatief_terrein_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, overig_agrarisch_terrein_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, bos_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, totaal_binnenwater_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, ijsselmeer_markermeer_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, afgesloten_zeearm_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, rijn_en_maas_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, randmeer_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, spaarbekken_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, recreatief_binnenwater_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, vloei_en_of_slibveld_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, overig_binnenwater_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, totaal_buitenwater_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, waddenzee_eems_dollard_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, oosterschelde_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, westerschelde_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_semi_bebouwd_terrein_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_semi_bebouwd_terrein_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(totaal_semi_bebouwd_terrein_growth, noordzee_growth) / (stddev_pop(totaal_semi_bebouwd_terrein_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'wrakkenopslagplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(wrakkenopslagplaats_growth) > 0 THEN covar_pop(stortplaats_growth, wrakkenopslagplaats_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(wrakkenopslagplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'begraafplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(begraafplaats_growth) > 0 THEN covar_pop(stortplaats_growth, begraafplaats_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(begraafplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'delfstofwinplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(delfstofwinplaats_growth) > 0 THEN covar_pop(stortplaats_growth, delfstofwinplaats_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(delfstofwinplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'bouwterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(bouwterrein_growth) > 0 THEN covar_pop(stortplaats_growth, bouwterrein_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(bouwterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'semi_verhard_overig_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 THEN covar_pop(stortplaats_growth, semi_verhard_overig_terrein_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(semi_verhard_overig_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(stortplaats_growth, totaal_recreatieterrein_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(stortplaats_growth, park_en_plantsoen_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(stortplaats_growth, sportterrein_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(stortplaats_growth, volkstuin_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(stortplaats_growth, dagrecreatief_terrein_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(stortplaats_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(stortplaats_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(stortplaats_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(stortplaats_growth, overig_agrarisch_terrein_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(stortplaats_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(stortplaats_growth, bos_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(stortplaats_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(stortplaats_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(stortplaats_growth, totaal_binnenwater_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(stortplaats_growth, ijsselmeer_markermeer_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(stortplaats_growth, afgesloten_zeearm_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(stortplaats_growth, rijn_en_maas_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(stortplaats_growth, randmeer_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(stortplaats_growth, spaarbekken_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(stortplaats_growth, recreatief_binnenwater_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(stortplaats_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(stortplaats_growth, vloei_en_of_slibveld_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(stortplaats_growth, overig_binnenwater_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(stortplaats_growth, totaal_buitenwater_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(stortplaats_growth, waddenzee_eems_dollard_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(stortplaats_growth, oosterschelde_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(stortplaats_growth, westerschelde_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'stortplaats_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(stortplaats_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(stortplaats_growth, noordzee_growth) / (stddev_pop(stortplaats_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'begraafplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(begraafplaats_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, begraafplaats_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(begraafplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'delfstofwinplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(delfstofwinplaats_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, delfstofwinplaats_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(delfstofwinplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'bouwterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(bouwterrein_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, bouwterrein_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(bouwterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'semi_verhard_overig_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, semi_verhard_overig_terrein_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(semi_verhard_overig_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, totaal_recreatieterrein_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, park_en_plantsoen_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, sportterrein_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, volkstuin_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, dagrecreatief_terrein_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, overig_agrarisch_terrein_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, bos_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, totaal_binnenwater_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, ijsselmeer_markermeer_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, afgesloten_zeearm_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, rijn_en_maas_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, randmeer_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, spaarbekken_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, recreatief_binnenwater_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, vloei_en_of_slibveld_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, overig_binnenwater_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, totaal_buitenwater_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, waddenzee_eems_dollard_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, oosterschelde_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, westerschelde_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'wrakkenopslagplaats_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(wrakkenopslagplaats_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(wrakkenopslagplaats_growth, noordzee_growth) / (stddev_pop(wrakkenopslagplaats_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'delfstofwinplaats_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(delfstofwinplaats_growth) > 0 THEN covar_pop(begraafplaats_growth, delfstofwinplaats_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(delfstofwinplaats_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'bouwterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(bouwterrein_growth) > 0 THEN covar_pop(begraafplaats_growth, bouwterrein_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(bouwterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'semi_verhard_overig_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 THEN covar_pop(begraafplaats_growth, semi_verhard_overig_terrein_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(semi_verhard_overig_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(begraafplaats_growth, totaal_recreatieterrein_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(begraafplaats_growth, park_en_plantsoen_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(begraafplaats_growth, sportterrein_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(begraafplaats_growth, volkstuin_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(begraafplaats_growth, dagrecreatief_terrein_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(begraafplaats_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(begraafplaats_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(begraafplaats_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(begraafplaats_growth, overig_agrarisch_terrein_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(begraafplaats_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(begraafplaats_growth, bos_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(begraafplaats_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(begraafplaats_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(begraafplaats_growth, totaal_binnenwater_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(begraafplaats_growth, ijsselmeer_markermeer_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(begraafplaats_growth, afgesloten_zeearm_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(begraafplaats_growth, rijn_en_maas_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(begraafplaats_growth, randmeer_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(begraafplaats_growth, spaarbekken_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(begraafplaats_growth, recreatief_binnenwater_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(begraafplaats_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(begraafplaats_growth, vloei_en_of_slibveld_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(begraafplaats_growth, overig_binnenwater_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(begraafplaats_growth, totaal_buitenwater_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(begraafplaats_growth, waddenzee_eems_dollard_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(begraafplaats_growth, oosterschelde_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(begraafplaats_growth, westerschelde_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'begraafplaats_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(begraafplaats_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(begraafplaats_growth, noordzee_growth) / (stddev_pop(begraafplaats_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'bouwterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(bouwterrein_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, bouwterrein_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(bouwterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'semi_verhard_overig_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, semi_verhard_overig_terrein_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(semi_verhard_overig_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, totaal_recreatieterrein_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, park_en_plantsoen_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, sportterrein_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, volkstuin_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, dagrecreatief_terrein_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, overig_agrarisch_terrein_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, bos_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, totaal_binnenwater_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, ijsselmeer_markermeer_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, afgesloten_zeearm_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, rijn_en_maas_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, randmeer_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, spaarbekken_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, recreatief_binnenwater_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, vloei_en_of_slibveld_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, overig_binnenwater_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, totaal_buitenwater_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, waddenzee_eems_dollard_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, oosterschelde_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, westerschelde_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'delfstofwinplaats_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(delfstofwinplaats_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(delfstofwinplaats_growth, noordzee_growth) / (stddev_pop(delfstofwinplaats_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'semi_verhard_overig_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 THEN covar_pop(bouwterrein_growth, semi_verhard_overig_terrein_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(semi_verhard_overig_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(bouwterrein_growth, totaal_recreatieterrein_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(bouwterrein_growth, park_en_plantsoen_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(bouwterrein_growth, sportterrein_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(bouwterrein_growth, volkstuin_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(bouwterrein_growth, dagrecreatief_terrein_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(bouwterrein_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(bouwterrein_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(bouwterrein_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(bouwterrein_growth, overig_agrarisch_terrein_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(bouwterrein_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(bouwterrein_growth, bos_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(bouwterrein_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(bouwterrein_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(bouwterrein_growth, totaal_binnenwater_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(bouwterrein_growth, ijsselmeer_markermeer_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(bouwterrein_growth, afgesloten_zeearm_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(bouwterrein_growth, rijn_en_maas_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(bouwterrein_growth, randmeer_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(bouwterrein_growth, spaarbekken_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(bouwterrein_growth, recreatief_binnenwater_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(bouwterrein_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(bouwterrein_growth, vloei_en_of_slibveld_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(bouwterrein_growth, overig_binnenwater_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(bouwterrein_growth, totaal_buitenwater_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(bouwterrein_growth, waddenzee_eems_dollard_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(bouwterrein_growth, oosterschelde_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(bouwterrein_growth, westerschelde_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bouwterrein_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bouwterrein_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(bouwterrein_growth, noordzee_growth) / (stddev_pop(bouwterrein_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'totaal_recreatieterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(totaal_recreatieterrein_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, totaal_recreatieterrein_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(totaal_recreatieterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, park_en_plantsoen_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, sportterrein_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, volkstuin_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, dagrecreatief_terrein_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, overig_agrarisch_terrein_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, bos_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, totaal_binnenwater_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, ijsselmeer_markermeer_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, afgesloten_zeearm_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, rijn_en_maas_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, randmeer_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, spaarbekken_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, recreatief_binnenwater_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, vloei_en_of_slibveld_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, overig_binnenwater_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, totaal_buitenwater_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, waddenzee_eems_dollard_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, oosterschelde_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, westerschelde_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'semi_verhard_overig_terrein_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(semi_verhard_overig_terrein_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(semi_verhard_overig_terrein_growth, noordzee_growth) / (stddev_pop(semi_verhard_overig_terrein_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'park_en_plantsoen_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(park_en_plantsoen_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, park_en_plantsoen_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(park_en_plantsoen_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, sportterrein_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, volkstuin_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, dagrecreatief_terrein_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, overig_agrarisch_terrein_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, bos_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, totaal_binnenwater_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, ijsselmeer_markermeer_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, afgesloten_zeearm_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, rijn_en_maas_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, randmeer_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, spaarbekken_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, recreatief_binnenwater_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, vloei_en_of_slibveld_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, overig_binnenwater_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, totaal_buitenwater_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, waddenzee_eems_dollard_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, oosterschelde_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, westerschelde_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_recreatieterrein_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_recreatieterrein_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(totaal_recreatieterrein_growth, noordzee_growth) / (stddev_pop(totaal_recreatieterrein_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'sportterrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(sportterrein_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, sportterrein_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(sportterrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, volkstuin_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, dagrecreatief_terrein_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, overig_agrarisch_terrein_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, bos_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, totaal_binnenwater_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, ijsselmeer_markermeer_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, afgesloten_zeearm_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, rijn_en_maas_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, randmeer_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, spaarbekken_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, recreatief_binnenwater_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, vloei_en_of_slibveld_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, overig_binnenwater_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, totaal_buitenwater_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, waddenzee_eems_dollard_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, oosterschelde_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, westerschelde_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'park_en_plantsoen_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(park_en_plantsoen_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(park_en_plantsoen_growth, noordzee_growth) / (stddev_pop(park_en_plantsoen_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'volkstuin_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(volkstuin_growth) > 0 THEN covar_pop(sportterrein_growth, volkstuin_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(volkstuin_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(sportterrein_growth, dagrecreatief_terrein_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(sportterrein_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(sportterrein_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(sportterrein_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(sportterrein_growth, overig_agrarisch_terrein_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(sportterrein_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(sportterrein_growth, bos_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(sportterrein_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(sportterrein_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(sportterrein_growth, totaal_binnenwater_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(sportterrein_growth, ijsselmeer_markermeer_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(sportterrein_growth, afgesloten_zeearm_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(sportterrein_growth, rijn_en_maas_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(sportterrein_growth, randmeer_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(sportterrein_growth, spaarbekken_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(sportterrein_growth, recreatief_binnenwater_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(sportterrein_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(sportterrein_growth, vloei_en_of_slibveld_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(sportterrein_growth, overig_binnenwater_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(sportterrein_growth, totaal_buitenwater_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(sportterrein_growth, waddenzee_eems_dollard_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(sportterrein_growth, oosterschelde_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(sportterrein_growth, westerschelde_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'sportterrein_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(sportterrein_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(sportterrein_growth, noordzee_growth) / (stddev_pop(sportterrein_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'dagrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(dagrecreatief_terrein_growth) > 0 THEN covar_pop(volkstuin_growth, dagrecreatief_terrein_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(dagrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(volkstuin_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(volkstuin_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(volkstuin_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(volkstuin_growth, overig_agrarisch_terrein_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(volkstuin_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(volkstuin_growth, bos_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(volkstuin_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(volkstuin_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(volkstuin_growth, totaal_binnenwater_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(volkstuin_growth, ijsselmeer_markermeer_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(volkstuin_growth, afgesloten_zeearm_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(volkstuin_growth, rijn_en_maas_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(volkstuin_growth, randmeer_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(volkstuin_growth, spaarbekken_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(volkstuin_growth, recreatief_binnenwater_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(volkstuin_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(volkstuin_growth, vloei_en_of_slibveld_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(volkstuin_growth, overig_binnenwater_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(volkstuin_growth, totaal_buitenwater_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(volkstuin_growth, waddenzee_eems_dollard_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(volkstuin_growth, oosterschelde_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(volkstuin_growth, westerschelde_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'volkstuin_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(volkstuin_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(volkstuin_growth, noordzee_growth) / (stddev_pop(volkstuin_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'verblijfsrecreatief_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, verblijfsrecreatief_terrein_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(verblijfsrecreatief_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, overig_agrarisch_terrein_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, bos_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, totaal_binnenwater_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, ijsselmeer_markermeer_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, afgesloten_zeearm_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, rijn_en_maas_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, randmeer_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, spaarbekken_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, recreatief_binnenwater_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, vloei_en_of_slibveld_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, overig_binnenwater_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, totaal_buitenwater_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, waddenzee_eems_dollard_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, oosterschelde_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, westerschelde_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'dagrecreatief_terrein_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(dagrecreatief_terrein_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(dagrecreatief_terrein_growth, noordzee_growth) / (stddev_pop(dagrecreatief_terrein_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'totaal_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, totaal_agrarisch_terrein_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(totaal_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, overig_agrarisch_terrein_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, bos_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, totaal_binnenwater_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, ijsselmeer_markermeer_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, afgesloten_zeearm_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, rijn_en_maas_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, randmeer_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, spaarbekken_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, recreatief_binnenwater_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, vloei_en_of_slibveld_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, overig_binnenwater_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, totaal_buitenwater_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, waddenzee_eems_dollard_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, oosterschelde_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, westerschelde_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'verblijfsrecreatief_terrein_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(verblijfsrecreatief_terrein_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(verblijfsrecreatief_terrein_growth, noordzee_growth) / (stddev_pop(verblijfsrecreatief_terrein_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'terrein_voor_glastuinbouw_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, terrein_voor_glastuinbouw_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(terrein_voor_glastuinbouw_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, overig_agrarisch_terrein_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, bos_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, totaal_binnenwater_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, ijsselmeer_markermeer_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, afgesloten_zeearm_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, rijn_en_maas_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, randmeer_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, spaarbekken_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, recreatief_binnenwater_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, vloei_en_of_slibveld_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, overig_binnenwater_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, totaal_buitenwater_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, waddenzee_eems_dollard_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, oosterschelde_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, westerschelde_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_agrarisch_terrein_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_agrarisch_terrein_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(totaal_agrarisch_terrein_growth, noordzee_growth) / (stddev_pop(totaal_agrarisch_terrein_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'overig_agrarisch_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, overig_agrarisch_terrein_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(overig_agrarisch_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, bos_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, totaal_binnenwater_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, ijsselmeer_markermeer_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, afgesloten_zeearm_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, rijn_en_maas_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, randmeer_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, spaarbekken_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, recreatief_binnenwater_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, vloei_en_of_slibveld_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, overig_binnenwater_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, totaal_buitenwater_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, waddenzee_eems_dollard_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, oosterschelde_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, westerschelde_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'terrein_voor_glastuinbouw_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(terrein_voor_glastuinbouw_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(terrein_voor_glastuinbouw_growth, noordzee_growth) / (stddev_pop(terrein_voor_glastuinbouw_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'totaal_bos_en_open_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, totaal_bos_en_open_natuurlijk_terrein_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, bos_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, totaal_binnenwater_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, ijsselmeer_markermeer_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, afgesloten_zeearm_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, rijn_en_maas_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, randmeer_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, spaarbekken_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, recreatief_binnenwater_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, vloei_en_of_slibveld_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, overig_binnenwater_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, totaal_buitenwater_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, waddenzee_eems_dollard_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, oosterschelde_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, westerschelde_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_agrarisch_terrein_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_agrarisch_terrein_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(overig_agrarisch_terrein_growth, noordzee_growth) / (stddev_pop(overig_agrarisch_terrein_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS a, 'bos_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(bos_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, bos_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(bos_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, totaal_binnenwater_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, ijsselmeer_markermeer_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, afgesloten_zeearm_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, rijn_en_maas_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, randmeer_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, spaarbekken_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, recreatief_binnenwater_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, vloei_en_of_slibveld_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, overig_binnenwater_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, totaal_buitenwater_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, waddenzee_eems_dollard_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, oosterschelde_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, westerschelde_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_bos_en_open_natuurlijk_terrein_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(totaal_bos_en_open_natuurlijk_terrein_growth, noordzee_growth) / (stddev_pop(totaal_bos_en_open_natuurlijk_terrein_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bos_growth' AS a, 'open_droog_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bos_growth) > 0 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 THEN covar_pop(bos_growth, open_droog_natuurlijk_terrein_growth) / (stddev_pop(bos_growth) * stddev_pop(open_droog_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bos_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bos_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(bos_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(bos_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bos_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bos_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(bos_growth, totaal_binnenwater_growth) / (stddev_pop(bos_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bos_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bos_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(bos_growth, ijsselmeer_markermeer_growth) / (stddev_pop(bos_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bos_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bos_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(bos_growth, afgesloten_zeearm_growth) / (stddev_pop(bos_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bos_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bos_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(bos_growth, rijn_en_maas_growth) / (stddev_pop(bos_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bos_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bos_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(bos_growth, randmeer_growth) / (stddev_pop(bos_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bos_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bos_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(bos_growth, spaarbekken_growth) / (stddev_pop(bos_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bos_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bos_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(bos_growth, recreatief_binnenwater_growth) / (stddev_pop(bos_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bos_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bos_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(bos_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(bos_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bos_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bos_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(bos_growth, vloei_en_of_slibveld_growth) / (stddev_pop(bos_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bos_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bos_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(bos_growth, overig_binnenwater_growth) / (stddev_pop(bos_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bos_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bos_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(bos_growth, totaal_buitenwater_growth) / (stddev_pop(bos_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bos_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bos_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(bos_growth, waddenzee_eems_dollard_growth) / (stddev_pop(bos_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bos_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bos_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(bos_growth, oosterschelde_growth) / (stddev_pop(bos_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bos_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bos_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(bos_growth, westerschelde_growth) / (stddev_pop(bos_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'bos_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(bos_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(bos_growth, noordzee_growth) / (stddev_pop(bos_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_droog_natuurlijk_terrein_growth' AS a, 'open_nat_natuurlijk_terrein_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 THEN covar_pop(open_droog_natuurlijk_terrein_growth, open_nat_natuurlijk_terrein_growth) / (stddev_pop(open_droog_natuurlijk_terrein_growth) * stddev_pop(open_nat_natuurlijk_terrein_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_droog_natuurlijk_terrein_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(open_droog_natuurlijk_terrein_growth, totaal_binnenwater_growth) / (stddev_pop(open_droog_natuurlijk_terrein_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_droog_natuurlijk_terrein_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(open_droog_natuurlijk_terrein_growth, ijsselmeer_markermeer_growth) / (stddev_pop(open_droog_natuurlijk_terrein_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_droog_natuurlijk_terrein_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(open_droog_natuurlijk_terrein_growth, afgesloten_zeearm_growth) / (stddev_pop(open_droog_natuurlijk_terrein_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_droog_natuurlijk_terrein_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(open_droog_natuurlijk_terrein_growth, rijn_en_maas_growth) / (stddev_pop(open_droog_natuurlijk_terrein_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_droog_natuurlijk_terrein_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(open_droog_natuurlijk_terrein_growth, randmeer_growth) / (stddev_pop(open_droog_natuurlijk_terrein_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_droog_natuurlijk_terrein_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(open_droog_natuurlijk_terrein_growth, spaarbekken_growth) / (stddev_pop(open_droog_natuurlijk_terrein_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_droog_natuurlijk_terrein_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(open_droog_natuurlijk_terrein_growth, recreatief_binnenwater_growth) / (stddev_pop(open_droog_natuurlijk_terrein_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_droog_natuurlijk_terrein_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(open_droog_natuurlijk_terrein_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(open_droog_natuurlijk_terrein_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_droog_natuurlijk_terrein_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(open_droog_natuurlijk_terrein_growth, vloei_en_of_slibveld_growth) / (stddev_pop(open_droog_natuurlijk_terrein_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_droog_natuurlijk_terrein_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(open_droog_natuurlijk_terrein_growth, overig_binnenwater_growth) / (stddev_pop(open_droog_natuurlijk_terrein_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_droog_natuurlijk_terrein_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(open_droog_natuurlijk_terrein_growth, totaal_buitenwater_growth) / (stddev_pop(open_droog_natuurlijk_terrein_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_droog_natuurlijk_terrein_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(open_droog_natuurlijk_terrein_growth, waddenzee_eems_dollard_growth) / (stddev_pop(open_droog_natuurlijk_terrein_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_droog_natuurlijk_terrein_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(open_droog_natuurlijk_terrein_growth, oosterschelde_growth) / (stddev_pop(open_droog_natuurlijk_terrein_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_droog_natuurlijk_terrein_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(open_droog_natuurlijk_terrein_growth, westerschelde_growth) / (stddev_pop(open_droog_natuurlijk_terrein_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_droog_natuurlijk_terrein_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_droog_natuurlijk_terrein_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(open_droog_natuurlijk_terrein_growth, noordzee_growth) / (stddev_pop(open_droog_natuurlijk_terrein_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_nat_natuurlijk_terrein_growth' AS a, 'totaal_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 AND stddev_pop(totaal_binnenwater_growth) > 0 THEN covar_pop(open_nat_natuurlijk_terrein_growth, totaal_binnenwater_growth) / (stddev_pop(open_nat_natuurlijk_terrein_growth) * stddev_pop(totaal_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_nat_natuurlijk_terrein_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(open_nat_natuurlijk_terrein_growth, ijsselmeer_markermeer_growth) / (stddev_pop(open_nat_natuurlijk_terrein_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_nat_natuurlijk_terrein_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(open_nat_natuurlijk_terrein_growth, afgesloten_zeearm_growth) / (stddev_pop(open_nat_natuurlijk_terrein_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_nat_natuurlijk_terrein_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(open_nat_natuurlijk_terrein_growth, rijn_en_maas_growth) / (stddev_pop(open_nat_natuurlijk_terrein_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_nat_natuurlijk_terrein_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(open_nat_natuurlijk_terrein_growth, randmeer_growth) / (stddev_pop(open_nat_natuurlijk_terrein_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_nat_natuurlijk_terrein_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(open_nat_natuurlijk_terrein_growth, spaarbekken_growth) / (stddev_pop(open_nat_natuurlijk_terrein_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_nat_natuurlijk_terrein_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(open_nat_natuurlijk_terrein_growth, recreatief_binnenwater_growth) / (stddev_pop(open_nat_natuurlijk_terrein_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_nat_natuurlijk_terrein_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(open_nat_natuurlijk_terrein_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(open_nat_natuurlijk_terrein_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_nat_natuurlijk_terrein_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(open_nat_natuurlijk_terrein_growth, vloei_en_of_slibveld_growth) / (stddev_pop(open_nat_natuurlijk_terrein_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_nat_natuurlijk_terrein_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(open_nat_natuurlijk_terrein_growth, overig_binnenwater_growth) / (stddev_pop(open_nat_natuurlijk_terrein_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_nat_natuurlijk_terrein_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(open_nat_natuurlijk_terrein_growth, totaal_buitenwater_growth) / (stddev_pop(open_nat_natuurlijk_terrein_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_nat_natuurlijk_terrein_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(open_nat_natuurlijk_terrein_growth, waddenzee_eems_dollard_growth) / (stddev_pop(open_nat_natuurlijk_terrein_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_nat_natuurlijk_terrein_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(open_nat_natuurlijk_terrein_growth, oosterschelde_growth) / (stddev_pop(open_nat_natuurlijk_terrein_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_nat_natuurlijk_terrein_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(open_nat_natuurlijk_terrein_growth, westerschelde_growth) / (stddev_pop(open_nat_natuurlijk_terrein_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'open_nat_natuurlijk_terrein_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(open_nat_natuurlijk_terrein_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(open_nat_natuurlijk_terrein_growth, noordzee_growth) / (stddev_pop(open_nat_natuurlijk_terrein_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_binnenwater_growth' AS a, 'ijsselmeer_markermeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_binnenwater_growth) > 0 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 THEN covar_pop(totaal_binnenwater_growth, ijsselmeer_markermeer_growth) / (stddev_pop(totaal_binnenwater_growth) * stddev_pop(ijsselmeer_markermeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_binnenwater_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_binnenwater_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(totaal_binnenwater_growth, afgesloten_zeearm_growth) / (stddev_pop(totaal_binnenwater_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_binnenwater_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_binnenwater_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(totaal_binnenwater_growth, rijn_en_maas_growth) / (stddev_pop(totaal_binnenwater_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_binnenwater_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_binnenwater_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(totaal_binnenwater_growth, randmeer_growth) / (stddev_pop(totaal_binnenwater_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_binnenwater_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_binnenwater_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(totaal_binnenwater_growth, spaarbekken_growth) / (stddev_pop(totaal_binnenwater_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_binnenwater_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_binnenwater_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(totaal_binnenwater_growth, recreatief_binnenwater_growth) / (stddev_pop(totaal_binnenwater_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_binnenwater_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_binnenwater_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(totaal_binnenwater_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(totaal_binnenwater_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_binnenwater_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_binnenwater_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(totaal_binnenwater_growth, vloei_en_of_slibveld_growth) / (stddev_pop(totaal_binnenwater_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_binnenwater_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_binnenwater_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(totaal_binnenwater_growth, overig_binnenwater_growth) / (stddev_pop(totaal_binnenwater_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_binnenwater_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_binnenwater_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(totaal_binnenwater_growth, totaal_buitenwater_growth) / (stddev_pop(totaal_binnenwater_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_binnenwater_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_binnenwater_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(totaal_binnenwater_growth, waddenzee_eems_dollard_growth) / (stddev_pop(totaal_binnenwater_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_binnenwater_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_binnenwater_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(totaal_binnenwater_growth, oosterschelde_growth) / (stddev_pop(totaal_binnenwater_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_binnenwater_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_binnenwater_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(totaal_binnenwater_growth, westerschelde_growth) / (stddev_pop(totaal_binnenwater_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_binnenwater_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_binnenwater_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(totaal_binnenwater_growth, noordzee_growth) / (stddev_pop(totaal_binnenwater_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'ijsselmeer_markermeer_growth' AS a, 'afgesloten_zeearm_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 AND stddev_pop(afgesloten_zeearm_growth) > 0 THEN covar_pop(ijsselmeer_markermeer_growth, afgesloten_zeearm_growth) / (stddev_pop(ijsselmeer_markermeer_growth) * stddev_pop(afgesloten_zeearm_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'ijsselmeer_markermeer_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(ijsselmeer_markermeer_growth, rijn_en_maas_growth) / (stddev_pop(ijsselmeer_markermeer_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'ijsselmeer_markermeer_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(ijsselmeer_markermeer_growth, randmeer_growth) / (stddev_pop(ijsselmeer_markermeer_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'ijsselmeer_markermeer_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(ijsselmeer_markermeer_growth, spaarbekken_growth) / (stddev_pop(ijsselmeer_markermeer_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'ijsselmeer_markermeer_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(ijsselmeer_markermeer_growth, recreatief_binnenwater_growth) / (stddev_pop(ijsselmeer_markermeer_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'ijsselmeer_markermeer_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(ijsselmeer_markermeer_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(ijsselmeer_markermeer_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'ijsselmeer_markermeer_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(ijsselmeer_markermeer_growth, vloei_en_of_slibveld_growth) / (stddev_pop(ijsselmeer_markermeer_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'ijsselmeer_markermeer_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(ijsselmeer_markermeer_growth, overig_binnenwater_growth) / (stddev_pop(ijsselmeer_markermeer_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'ijsselmeer_markermeer_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(ijsselmeer_markermeer_growth, totaal_buitenwater_growth) / (stddev_pop(ijsselmeer_markermeer_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'ijsselmeer_markermeer_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(ijsselmeer_markermeer_growth, waddenzee_eems_dollard_growth) / (stddev_pop(ijsselmeer_markermeer_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'ijsselmeer_markermeer_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(ijsselmeer_markermeer_growth, oosterschelde_growth) / (stddev_pop(ijsselmeer_markermeer_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'ijsselmeer_markermeer_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(ijsselmeer_markermeer_growth, westerschelde_growth) / (stddev_pop(ijsselmeer_markermeer_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'ijsselmeer_markermeer_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(ijsselmeer_markermeer_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(ijsselmeer_markermeer_growth, noordzee_growth) / (stddev_pop(ijsselmeer_markermeer_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'afgesloten_zeearm_growth' AS a, 'rijn_en_maas_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(afgesloten_zeearm_growth) > 0 AND stddev_pop(rijn_en_maas_growth) > 0 THEN covar_pop(afgesloten_zeearm_growth, rijn_en_maas_growth) / (stddev_pop(afgesloten_zeearm_growth) * stddev_pop(rijn_en_maas_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'afgesloten_zeearm_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(afgesloten_zeearm_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(afgesloten_zeearm_growth, randmeer_growth) / (stddev_pop(afgesloten_zeearm_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'afgesloten_zeearm_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(afgesloten_zeearm_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(afgesloten_zeearm_growth, spaarbekken_growth) / (stddev_pop(afgesloten_zeearm_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'afgesloten_zeearm_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(afgesloten_zeearm_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(afgesloten_zeearm_growth, recreatief_binnenwater_growth) / (stddev_pop(afgesloten_zeearm_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'afgesloten_zeearm_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(afgesloten_zeearm_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(afgesloten_zeearm_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(afgesloten_zeearm_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'afgesloten_zeearm_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(afgesloten_zeearm_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(afgesloten_zeearm_growth, vloei_en_of_slibveld_growth) / (stddev_pop(afgesloten_zeearm_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'afgesloten_zeearm_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(afgesloten_zeearm_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(afgesloten_zeearm_growth, overig_binnenwater_growth) / (stddev_pop(afgesloten_zeearm_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'afgesloten_zeearm_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(afgesloten_zeearm_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(afgesloten_zeearm_growth, totaal_buitenwater_growth) / (stddev_pop(afgesloten_zeearm_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'afgesloten_zeearm_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(afgesloten_zeearm_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(afgesloten_zeearm_growth, waddenzee_eems_dollard_growth) / (stddev_pop(afgesloten_zeearm_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'afgesloten_zeearm_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(afgesloten_zeearm_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(afgesloten_zeearm_growth, oosterschelde_growth) / (stddev_pop(afgesloten_zeearm_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'afgesloten_zeearm_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(afgesloten_zeearm_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(afgesloten_zeearm_growth, westerschelde_growth) / (stddev_pop(afgesloten_zeearm_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'afgesloten_zeearm_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(afgesloten_zeearm_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(afgesloten_zeearm_growth, noordzee_growth) / (stddev_pop(afgesloten_zeearm_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'rijn_en_maas_growth' AS a, 'randmeer_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(rijn_en_maas_growth) > 0 AND stddev_pop(randmeer_growth) > 0 THEN covar_pop(rijn_en_maas_growth, randmeer_growth) / (stddev_pop(rijn_en_maas_growth) * stddev_pop(randmeer_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'rijn_en_maas_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(rijn_en_maas_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(rijn_en_maas_growth, spaarbekken_growth) / (stddev_pop(rijn_en_maas_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'rijn_en_maas_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(rijn_en_maas_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(rijn_en_maas_growth, recreatief_binnenwater_growth) / (stddev_pop(rijn_en_maas_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'rijn_en_maas_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(rijn_en_maas_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(rijn_en_maas_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(rijn_en_maas_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'rijn_en_maas_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(rijn_en_maas_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(rijn_en_maas_growth, vloei_en_of_slibveld_growth) / (stddev_pop(rijn_en_maas_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'rijn_en_maas_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(rijn_en_maas_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(rijn_en_maas_growth, overig_binnenwater_growth) / (stddev_pop(rijn_en_maas_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'rijn_en_maas_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(rijn_en_maas_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(rijn_en_maas_growth, totaal_buitenwater_growth) / (stddev_pop(rijn_en_maas_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'rijn_en_maas_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(rijn_en_maas_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(rijn_en_maas_growth, waddenzee_eems_dollard_growth) / (stddev_pop(rijn_en_maas_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'rijn_en_maas_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(rijn_en_maas_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(rijn_en_maas_growth, oosterschelde_growth) / (stddev_pop(rijn_en_maas_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'rijn_en_maas_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(rijn_en_maas_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(rijn_en_maas_growth, westerschelde_growth) / (stddev_pop(rijn_en_maas_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'rijn_en_maas_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(rijn_en_maas_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(rijn_en_maas_growth, noordzee_growth) / (stddev_pop(rijn_en_maas_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'randmeer_growth' AS a, 'spaarbekken_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(randmeer_growth) > 0 AND stddev_pop(spaarbekken_growth) > 0 THEN covar_pop(randmeer_growth, spaarbekken_growth) / (stddev_pop(randmeer_growth) * stddev_pop(spaarbekken_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'randmeer_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(randmeer_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(randmeer_growth, recreatief_binnenwater_growth) / (stddev_pop(randmeer_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'randmeer_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(randmeer_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(randmeer_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(randmeer_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'randmeer_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(randmeer_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(randmeer_growth, vloei_en_of_slibveld_growth) / (stddev_pop(randmeer_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'randmeer_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(randmeer_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(randmeer_growth, overig_binnenwater_growth) / (stddev_pop(randmeer_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'randmeer_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(randmeer_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(randmeer_growth, totaal_buitenwater_growth) / (stddev_pop(randmeer_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'randmeer_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(randmeer_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(randmeer_growth, waddenzee_eems_dollard_growth) / (stddev_pop(randmeer_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'randmeer_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(randmeer_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(randmeer_growth, oosterschelde_growth) / (stddev_pop(randmeer_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'randmeer_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(randmeer_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(randmeer_growth, westerschelde_growth) / (stddev_pop(randmeer_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'randmeer_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(randmeer_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(randmeer_growth, noordzee_growth) / (stddev_pop(randmeer_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spaarbekken_growth' AS a, 'recreatief_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spaarbekken_growth) > 0 AND stddev_pop(recreatief_binnenwater_growth) > 0 THEN covar_pop(spaarbekken_growth, recreatief_binnenwater_growth) / (stddev_pop(spaarbekken_growth) * stddev_pop(recreatief_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spaarbekken_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spaarbekken_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(spaarbekken_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(spaarbekken_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spaarbekken_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spaarbekken_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(spaarbekken_growth, vloei_en_of_slibveld_growth) / (stddev_pop(spaarbekken_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spaarbekken_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spaarbekken_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(spaarbekken_growth, overig_binnenwater_growth) / (stddev_pop(spaarbekken_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spaarbekken_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spaarbekken_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(spaarbekken_growth, totaal_buitenwater_growth) / (stddev_pop(spaarbekken_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spaarbekken_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spaarbekken_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(spaarbekken_growth, waddenzee_eems_dollard_growth) / (stddev_pop(spaarbekken_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spaarbekken_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spaarbekken_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(spaarbekken_growth, oosterschelde_growth) / (stddev_pop(spaarbekken_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spaarbekken_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spaarbekken_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(spaarbekken_growth, westerschelde_growth) / (stddev_pop(spaarbekken_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'spaarbekken_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(spaarbekken_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(spaarbekken_growth, noordzee_growth) / (stddev_pop(spaarbekken_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'recreatief_binnenwater_growth' AS a, 'binnenwater_voor_delfstofwinning_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(recreatief_binnenwater_growth) > 0 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 THEN covar_pop(recreatief_binnenwater_growth, binnenwater_voor_delfstofwinning_growth) / (stddev_pop(recreatief_binnenwater_growth) * stddev_pop(binnenwater_voor_delfstofwinning_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'recreatief_binnenwater_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(recreatief_binnenwater_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(recreatief_binnenwater_growth, vloei_en_of_slibveld_growth) / (stddev_pop(recreatief_binnenwater_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'recreatief_binnenwater_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(recreatief_binnenwater_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(recreatief_binnenwater_growth, overig_binnenwater_growth) / (stddev_pop(recreatief_binnenwater_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'recreatief_binnenwater_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(recreatief_binnenwater_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(recreatief_binnenwater_growth, totaal_buitenwater_growth) / (stddev_pop(recreatief_binnenwater_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'recreatief_binnenwater_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(recreatief_binnenwater_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(recreatief_binnenwater_growth, waddenzee_eems_dollard_growth) / (stddev_pop(recreatief_binnenwater_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'recreatief_binnenwater_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(recreatief_binnenwater_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(recreatief_binnenwater_growth, oosterschelde_growth) / (stddev_pop(recreatief_binnenwater_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'recreatief_binnenwater_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(recreatief_binnenwater_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(recreatief_binnenwater_growth, westerschelde_growth) / (stddev_pop(recreatief_binnenwater_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'recreatief_binnenwater_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(recreatief_binnenwater_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(recreatief_binnenwater_growth, noordzee_growth) / (stddev_pop(recreatief_binnenwater_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'binnenwater_voor_delfstofwinning_growth' AS a, 'vloei_en_of_slibveld_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 THEN covar_pop(binnenwater_voor_delfstofwinning_growth, vloei_en_of_slibveld_growth) / (stddev_pop(binnenwater_voor_delfstofwinning_growth) * stddev_pop(vloei_en_of_slibveld_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'binnenwater_voor_delfstofwinning_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(binnenwater_voor_delfstofwinning_growth, overig_binnenwater_growth) / (stddev_pop(binnenwater_voor_delfstofwinning_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'binnenwater_voor_delfstofwinning_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(binnenwater_voor_delfstofwinning_growth, totaal_buitenwater_growth) / (stddev_pop(binnenwater_voor_delfstofwinning_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'binnenwater_voor_delfstofwinning_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(binnenwater_voor_delfstofwinning_growth, waddenzee_eems_dollard_growth) / (stddev_pop(binnenwater_voor_delfstofwinning_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'binnenwater_voor_delfstofwinning_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(binnenwater_voor_delfstofwinning_growth, oosterschelde_growth) / (stddev_pop(binnenwater_voor_delfstofwinning_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'binnenwater_voor_delfstofwinning_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(binnenwater_voor_delfstofwinning_growth, westerschelde_growth) / (stddev_pop(binnenwater_voor_delfstofwinning_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'binnenwater_voor_delfstofwinning_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(binnenwater_voor_delfstofwinning_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(binnenwater_voor_delfstofwinning_growth, noordzee_growth) / (stddev_pop(binnenwater_voor_delfstofwinning_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vloei_en_of_slibveld_growth' AS a, 'overig_binnenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 AND stddev_pop(overig_binnenwater_growth) > 0 THEN covar_pop(vloei_en_of_slibveld_growth, overig_binnenwater_growth) / (stddev_pop(vloei_en_of_slibveld_growth) * stddev_pop(overig_binnenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vloei_en_of_slibveld_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(vloei_en_of_slibveld_growth, totaal_buitenwater_growth) / (stddev_pop(vloei_en_of_slibveld_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vloei_en_of_slibveld_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(vloei_en_of_slibveld_growth, waddenzee_eems_dollard_growth) / (stddev_pop(vloei_en_of_slibveld_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vloei_en_of_slibveld_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(vloei_en_of_slibveld_growth, oosterschelde_growth) / (stddev_pop(vloei_en_of_slibveld_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vloei_en_of_slibveld_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(vloei_en_of_slibveld_growth, westerschelde_growth) / (stddev_pop(vloei_en_of_slibveld_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'vloei_en_of_slibveld_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(vloei_en_of_slibveld_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(vloei_en_of_slibveld_growth, noordzee_growth) / (stddev_pop(vloei_en_of_slibveld_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_binnenwater_growth' AS a, 'totaal_buitenwater_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_binnenwater_growth) > 0 AND stddev_pop(totaal_buitenwater_growth) > 0 THEN covar_pop(overig_binnenwater_growth, totaal_buitenwater_growth) / (stddev_pop(overig_binnenwater_growth) * stddev_pop(totaal_buitenwater_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_binnenwater_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_binnenwater_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(overig_binnenwater_growth, waddenzee_eems_dollard_growth) / (stddev_pop(overig_binnenwater_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_binnenwater_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_binnenwater_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(overig_binnenwater_growth, oosterschelde_growth) / (stddev_pop(overig_binnenwater_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_binnenwater_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_binnenwater_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(overig_binnenwater_growth, westerschelde_growth) / (stddev_pop(overig_binnenwater_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'overig_binnenwater_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(overig_binnenwater_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(overig_binnenwater_growth, noordzee_growth) / (stddev_pop(overig_binnenwater_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_buitenwater_growth' AS a, 'waddenzee_eems_dollard_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_buitenwater_growth) > 0 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 THEN covar_pop(totaal_buitenwater_growth, waddenzee_eems_dollard_growth) / (stddev_pop(totaal_buitenwater_growth) * stddev_pop(waddenzee_eems_dollard_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_buitenwater_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_buitenwater_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(totaal_buitenwater_growth, oosterschelde_growth) / (stddev_pop(totaal_buitenwater_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_buitenwater_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_buitenwater_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(totaal_buitenwater_growth, westerschelde_growth) / (stddev_pop(totaal_buitenwater_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'totaal_buitenwater_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(totaal_buitenwater_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(totaal_buitenwater_growth, noordzee_growth) / (stddev_pop(totaal_buitenwater_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'waddenzee_eems_dollard_growth' AS a, 'oosterschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 AND stddev_pop(oosterschelde_growth) > 0 THEN covar_pop(waddenzee_eems_dollard_growth, oosterschelde_growth) / (stddev_pop(waddenzee_eems_dollard_growth) * stddev_pop(oosterschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'waddenzee_eems_dollard_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(waddenzee_eems_dollard_growth, westerschelde_growth) / (stddev_pop(waddenzee_eems_dollard_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'waddenzee_eems_dollard_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(waddenzee_eems_dollard_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(waddenzee_eems_dollard_growth, noordzee_growth) / (stddev_pop(waddenzee_eems_dollard_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'oosterschelde_growth' AS a, 'westerschelde_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(oosterschelde_growth) > 0 AND stddev_pop(westerschelde_growth) > 0 THEN covar_pop(oosterschelde_growth, westerschelde_growth) / (stddev_pop(oosterschelde_growth) * stddev_pop(westerschelde_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'oosterschelde_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(oosterschelde_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(oosterschelde_growth, noordzee_growth) / (stddev_pop(oosterschelde_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table
  UNION ALL SELECT 'westerschelde_growth' AS a, 'noordzee_growth' AS b, CASE WHEN count(*) >= 2 AND stddev_pop(westerschelde_growth) > 0 AND stddev_pop(noordzee_growth) > 0 THEN covar_pop(westerschelde_growth, noordzee_growth) / (stddev_pop(westerschelde_growth) * stddev_pop(noordzee_growth)) END AS value FROM feature_table)
SELECT a AS "index", b AS variable, value FROM pairs UNION ALL SELECT b AS "index", a AS variable, value FROM pairs
