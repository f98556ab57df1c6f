-- national_land_distribution: rows as computed from the typed tables (typed_tables.sql precedes this text).
, latest AS (
  SELECT n.regio_key, n.jaar, l.totale_oppervlakte, l.totaal_verkeersterrein, l.spoorterrein, l.wegverkeersterrein, l.vliegveld, l.totaal_bebouwd_terrein, l.woonterrein, l.terrein_voor_detailhandel_en_horeca, l.terrein_voor_openbare_voorzieningen, l.terrein_voor_sociaal_culturele_voorz, l.bedrijventerrein, l.totaal_semi_bebouwd_terrein, l.stortplaats, l.wrakkenopslagplaats, l.begraafplaats, l.delfstofwinplaats, l.bouwterrein, l.semi_verhard_overig_terrein, l.totaal_recreatieterrein, l.park_en_plantsoen, l.sportterrein, l.volkstuin, l.dagrecreatief_terrein, l.verblijfsrecreatief_terrein, l.totaal_agrarisch_terrein, l.terrein_voor_glastuinbouw, l.overig_agrarisch_terrein, l.totaal_bos_en_open_natuurlijk_terrein, l.bos, l.open_droog_natuurlijk_terrein, l.open_nat_natuurlijk_terrein, l.totaal_binnenwater, l.ijsselmeer_markermeer, l.afgesloten_zeearm, l.rijn_en_maas, l.randmeer, l.spaarbekken, l.recreatief_binnenwater, l.binnenwater_voor_delfstofwinning, l.vloei_en_of_slibveld, l.overig_binnenwater, l.totaal_buitenwater, l.waddenzee_eems_dollard, l.oosterschelde, l.westerschelde, l.noordzee
  FROM national_population n JOIN land_fact l ON l.regio_key = n.regio_key AND l.datum_key = n.datum_key
  WHERE n.geslacht = 'Totaal mannen en vrouwen'
    AND n.jaar = (SELECT max(n2.jaar) FROM national_population n2 JOIN land_fact l2 ON l2.regio_key = n2.regio_key
                  AND l2.datum_key = n2.datum_key WHERE n2.geslacht = 'Totaal mannen en vrouwen')
), long AS (
  SELECT regio_key, jaar, 'main' AS level, 'totaal_verkeersterrein' AS category, totaal_verkeersterrein AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'spoorterrein' AS category, spoorterrein AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'wegverkeersterrein' AS category, wegverkeersterrein AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'vliegveld' AS category, vliegveld AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'main' AS level, 'totaal_bebouwd_terrein' AS category, totaal_bebouwd_terrein AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'woonterrein' AS category, woonterrein AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'terrein_voor_detailhandel_en_horeca' AS category, terrein_voor_detailhandel_en_horeca AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'terrein_voor_openbare_voorzieningen' AS category, terrein_voor_openbare_voorzieningen AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'terrein_voor_sociaal_culturele_voorz' AS category, terrein_voor_sociaal_culturele_voorz AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'bedrijventerrein' AS category, bedrijventerrein AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'main' AS level, 'totaal_semi_bebouwd_terrein' AS category, totaal_semi_bebouwd_terrein AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'stortplaats' AS category, stortplaats AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'wrakkenopslagplaats' AS category, wrakkenopslagplaats AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'begraafplaats' AS category, begraafplaats AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'delfstofwinplaats' AS category, delfstofwinplaats AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'bouwterrein' AS category, bouwterrein AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'semi_verhard_overig_terrein' AS category, semi_verhard_overig_terrein AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'main' AS level, 'totaal_recreatieterrein' AS category, totaal_recreatieterrein AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'park_en_plantsoen' AS category, park_en_plantsoen AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'sportterrein' AS category, sportterrein AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'volkstuin' AS category, volkstuin AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'dagrecreatief_terrein' AS category, dagrecreatief_terrein AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'verblijfsrecreatief_terrein' AS category, verblijfsrecreatief_terrein AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'main' AS level, 'totaal_agrarisch_terrein' AS category, totaal_agrarisch_terrein AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'terrein_voor_glastuinbouw' AS category, terrein_voor_glastuinbouw AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'overig_agrarisch_terrein' AS category, overig_agrarisch_terrein AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'main' AS level, 'totaal_bos_en_open_natuurlijk_terrein' AS category, totaal_bos_en_open_natuurlijk_terrein AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'bos' AS category, bos AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'open_droog_natuurlijk_terrein' AS category, open_droog_natuurlijk_terrein AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'open_nat_natuurlijk_terrein' AS category, open_nat_natuurlijk_terrein AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'main' AS level, 'totaal_binnenwater' AS category, totaal_binnenwater AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'ijsselmeer_markermeer' AS category, ijsselmeer_markermeer AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'afgesloten_zeearm' AS category, afgesloten_zeearm AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'rijn_en_maas' AS category, rijn_en_maas AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'randmeer' AS category, randmeer AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'spaarbekken' AS category, spaarbekken AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'recreatief_binnenwater' AS category, recreatief_binnenwater AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'binnenwater_voor_delfstofwinning' AS category, binnenwater_voor_delfstofwinning AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'vloei_en_of_slibveld' AS category, vloei_en_of_slibveld AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'overig_binnenwater' AS category, overig_binnenwater AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'main' AS level, 'totaal_buitenwater' AS category, totaal_buitenwater AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'waddenzee_eems_dollard' AS category, waddenzee_eems_dollard AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'oosterschelde' AS category, oosterschelde AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'westerschelde' AS category, westerschelde AS area FROM latest
  UNION ALL SELECT regio_key, jaar, 'sub' AS level, 'noordzee' AS category, noordzee AS area FROM latest
)
SELECT regio_key, jaar, level, category || '_relative' AS variable,
  CASE WHEN sum(area) OVER (PARTITION BY regio_key, jaar, level) <> 0
       THEN area / CAST(sum(area) OVER (PARTITION BY regio_key, jaar, level) AS DOUBLE) END AS share
FROM long WHERE area IS NOT NULL
